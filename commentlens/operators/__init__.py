"""DataFrame-to-DataFrame operators; each takes its input tables first."""
