"""Compute per-row text statistics as a single native Spark expression, with no Python UDF or shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns

# Words are delimited by ASCII whitespace. The symbols are characters typical of markup, tables and spam.
_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"

_WINDOW_WORDS = 5


def text_counts(text: Column) -> Column:
    """Return a struct of word, character and line counts. All are 0 if the text is null or has no words.

    - ``n_words``, ``word_chars``: words, and the code points they contain.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: symbols, uppercase letters and non-letters within words.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_echoes``: words equal to the previous word.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, word_chars: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(word_chars),
            "n_symbols": F.regexp_count(word_chars, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS,
                _let(_sliding_windows(words), _count_repeated_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(word_chars, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(word_chars, F.lit(r"\P{L}")),
            "n_echoes": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words_expr = F.array_remove(F.split(text, _SPACE), "")
    lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    return _let(
        words_expr,
        lambda words: _let(
            F.array_join(words, ""),
            lambda word_chars: _let(
                lines_expr, lambda lines: build_counts(words, word_chars, lines)
            ),
        ),
    )


def text_measures(counts: Column) -> dict[str, Column]:
    """Derive the metrics used by quality rules from ``text_counts``. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "echo_share": ratio("n_echoes", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), body)[0]


def _sliding_windows(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + i] for i in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped in the common case where there are none."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_entries, index - 1).window,
                F.get(sorted_entries, index + 1).window,
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    entries = F.transform(
        windows,
        lambda window, start: F.struct(*alias_columns(window=window, start=start)),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        _let(_let(F.sort_array(entries), find_repeated_starts), count_covered_words),
    ).otherwise(0)
