"""Whole licence texts, and the wordings by which notices name a licence, by SPDX identifier.

Long texts lie in the folder ``spdx``, one file for each identifier.
"""

from __future__ import annotations

from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Where the instructions for users of a licence begin; copies often leave them out.
_APPENDICES = ("APPENDIX: How to apply the Apache License", "Appendix: How to Apply These Terms",
               "How to Apply These Terms to Your", "ADDENDUM: How to use this License", "EXHIBIT A -", "Exhibit A -")
_END = "END OF TERMS AND CONDITIONS"


def _versions(text: str) -> list[str]:
    """The text as published, without its appendix, and without the line that ends its terms."""
    found = [text]
    for mark in _APPENDICES:
        terms, at, _ = text.rpartition(mark)
        if at:
            found += [terms, terms.rpartition(_END)[0] or terms]
    return found


def _stored_texts() -> list[tuple[str, str]]:
    names = sorted(f.name for f in files(__package__).joinpath("spdx").iterdir() if f.name.endswith(".txt"))
    return [(name.removesuffix(".txt"), version) for name in names
            for version in _versions(files(__package__).joinpath("spdx", name).read_text(encoding="utf-8"))]


#: (SPDX identifier, text)
LICENSE_TEXTS = (
    ("MIT", f"MIT License\n\nCopyright (c) <year> <copyright holders>\n\n{_MIT_GRANT}"),
    ("ISC", f"ISC License\n\nCopyright (c) <year> <copyright holders>\n\n{_ISC_GRANT}"),
    *_stored_texts(),
)

_LATER = r"(?: or(?: at your option)?(?: any)? later(?: version)?| only)?"


def _gnu(name: str, short: str, version: str) -> str:
    """A GNU licence of one version, with what follows about later ones."""
    number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
    return (rf"(?:gnu {name} license(?: {short})?|(?:gnu )?{short})(?: as published by the free software foundation)?"
            rf"(?: either)?(?: version)? ?v?{number}\b(?! [0-9])(?: of the license)?{_LATER}")


def _creative_commons(terms: str, short: str, version: str) -> str:
    number = version.replace(".", " ")
    return (rf"(?:creative commons {terms}(?: cc {short})?(?: license)?|(?:creative commons |cc ){short})"
            rf"(?: license)?(?: version)? {number}\b(?: international| unported)?(?: public)?(?: license)?")


_GNU = (("GPL", "general public", "gpl", ("1.0", "2.0", "3.0")), ("LGPL", "(?:lesser|library) general public", "lgpl", ("2.0", "2.1", "3.0")),
        ("AGPL", "affero general public", "agpl", ("3.0",)), ("GFDL", "free documentation", "g?fdl", ("1.1", "1.2", "1.3")))
_CREATIVE_COMMONS = (("BY", "attribution"), ("BY-SA", "attribution share ?alike"), ("BY-ND", "attribution no ?deriv(?:ative|ate)?s?(?: works)?"),
                     ("BY-NC", "attribution non ?commercial"), ("BY-NC-SA", "attribution non ?commercial share ?alike"),
                     ("BY-NC-ND", "attribution non ?commercial no ?deriv(?:ative|ate)?s?(?: works)?"))

#: (SPDX identifier, pattern of its names in canonical text)
LICENSE_NAMES = (
    ("MIT-0", r"mit (?:0|no attribution)(?: license)?"),
    ("MIT", r"(?:mit|expat)(?: x11)?\b(?! (?:0|no attribution)\b)(?: license)?(?: mit)?"),
    ("ISC", r"isc(?: license)?"),
    ("Apache-2.0", r"(?:apache(?: software)?(?: license)?|asl)(?: version)? ?2(?: 0)?\b(?: license)?"),
    ("0BSD", r"(?:0bsd|(?:bsd )?zero clause bsd|bsd (?:0|zero) clause)(?: license)?"),
    ("BSD-2-Clause", r"(?:simplified bsd|freebsd|(?:bsd )?(?:2|two) clause(?: bsd)?)(?: simplified)?(?: license)?"),
    ("BSD-3-Clause", r"(?:(?:new|revised|modified) bsd|(?:bsd )?(?:3|three) clause(?: bsd)?)(?: new or revised)?(?: license)?"),
    ("BSL-1.0", r"(?:boost software license|bsl)(?: version)? 1 0"),
    ("MPL-1.1", r"(?:mozilla public license|mpl)(?: version)? ?1 1"),
    ("MPL-2.0", r"(?:mozilla public license|mpl)(?: version)? ?2(?: 0)?"),
    ("EPL-1.0", r"(?:eclipse public license|epl)(?: version)? ?1 0"),
    ("EPL-2.0", r"(?:eclipse public license|epl)(?: version)? ?2(?: 0)?"),
    ("OFL-1.1", r"(?:sil )?(?:open font license|ofl)(?: version)? ?1 1"),
    ("Unlicense", r"unlicense"),
    ("Zlib", r"zlib(?: license)?"),
    ("CC0-1.0", r"(?:creative commons )?(?:cc0|zero)(?: version)?(?: 1 0)?(?: universal)?(?: license)?"),
    *((f"{name}-{version}", _gnu(words, short, version)) for name, words, short, versions in _GNU for version in versions),
    *((f"CC-{short}-{version}", _creative_commons(terms, short.lower().replace("-", " "), version))
      for short, terms in _CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0")),
)
#: Identifiers that go on with -only or -or-later.
GNU_LICENSES = {f"{name}-{version}" for name, _, _, versions in _GNU for version in versions}
