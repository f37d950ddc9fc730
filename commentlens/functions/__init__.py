"""Column-to-column helpers built only from Spark's JVM functions."""

from commentlens.functions.rounding import cents, to_fixed2
from commentlens.functions.text import (
    JS_WS,
    PY_WS,
    clean_text,
    is_blank,
    remove_stop_words,
    split_tokens,
    word_count,
    word_tokens,
)
from commentlens.functions.stopwords import ENGLISH_STOP_WORDS, KEEP_WORDS, stop_words_for_text
from commentlens.functions.urls import extract_video_id
from commentlens.functions.times import parse_instant, sentiment_label

__all__ = [
    "ENGLISH_STOP_WORDS", "JS_WS", "KEEP_WORDS", "PY_WS", "cents", "clean_text", "extract_video_id",
    "is_blank", "parse_instant", "remove_stop_words", "sentiment_label", "split_tokens",
    "stop_words_for_text", "to_fixed2", "word_count", "word_tokens",
]
