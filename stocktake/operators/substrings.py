"""Join texts to the short search strings (needles) they contain, without a cross join."""

import itertools
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    flatten,
    inline,
    left,
    lit,
    regexp_extract_all,
    struct,
    substr,
    substring,
    transform,
)

from stocktake.operators.joins import skew_join

# Number of leading needle characters used to find candidate positions in a text.
_PREFIX_LENGTH = 4

# Positions checked against needles of the same length: the prefix and the last two characters.
_SIGNATURE_POSITIONS = (*range(1, _PREFIX_LENGTH + 1), -2, -1)

# Maps each needle length to the characters seen at each signature position.
_Signatures = dict[int, list[str]]


@dataclass(frozen=True)
class _NeedlePattern:
    """The distinct lengths of a group of needles, and a regex matching their possible prefixes."""

    lengths: list[int]
    start_pattern: str


def _build_signatures(needles: DataFrame, needle_col: str) -> _Signatures:
    """Collect a signature per needle length. Its size depends on the alphabet, not the row count."""
    length = F.length(needle_col)
    char_sets = (
        collect_set(substring(needle_col, position, 1))
        for position in _SIGNATURE_POSITIONS
    )
    signature = array(*(array_join(characters, "") for characters in char_sets))
    return dict(needles.where(length > 0).groupBy(length).agg(signature).collect())


def _matches_signature(substring_col: str, signatures: _Signatures) -> Column:
    """Check whether a substring's prefix and suffix match the signature for its length."""
    by_length = create_map(*map(lit, itertools.chain(*signatures.items())))
    signature = by_length.cast("map<int, array<string>>")[F.length(substring_col)]
    conditions = (
        signature[i].contains(substring(substring_col, position, 1))
        for i, position in enumerate(_SIGNATURE_POSITIONS)
    )
    return reduce(operator.and_, conditions)


def _build_needle_patterns(signatures: _Signatures) -> list[_NeedlePattern]:
    """Merge the signatures into at most four patterns, one per prefix length.

    Very short needles can start almost anywhere. Giving them separate patterns means only their
    few lengths are tried at all those positions.
    """

    def build_char_class(lengths: list[int], position: int) -> str:
        characters = {
            char for length in lengths for char in signatures[length][position]
        }
        return (
            "[" + "".join(rf"\x{{{ord(char):x}}}" for char in sorted(characters)) + "]"
        )

    patterns = []
    for prefix_length, group in itertools.groupby(
        sorted(signatures), lambda length: min(length, _PREFIX_LENGTH)
    ):
        lengths = list(group)
        start_pattern = "".join(
            build_char_class(lengths, position) for position in range(prefix_length)
        )
        patterns.append(_NeedlePattern(lengths, start_pattern))
    return patterns or [_NeedlePattern([1], "(?!)")]


def _extract_occurrences(text_col: str, needle_pattern: _NeedlePattern) -> Column:
    """Extract every candidate substring, with one character of context on each side."""
    quantifier = f"{{{needle_pattern.lengths[0] + 1},{needle_pattern.lengths[-1] + 1}}}"
    regex = f"(?s)(?=(.(?={needle_pattern.start_pattern}).{quantifier}))."
    windows = regexp_extract_all(concat(lit(" "), text_col, lit(" ")), lit(regex), 1)
    widths = lit([length + 2 for length in needle_pattern.lengths])

    def extract_prefixes(window: Column) -> Column:
        valid_widths = F.filter(widths, lambda width: width <= F.length(window))
        return transform(valid_widths, lambda width: left(window, width))

    return flatten(transform(windows, extract_prefixes))


def _strip_context_chars(occurrences: Column) -> Column:
    return transform(occurrences, lambda x: substr(x, lit(2), F.length(x) - 2))


def candidate_substrings(
    texts: DataFrame,
    text_col: str,
    needles: DataFrame,
    needle_col: str,
    word_class: str | None = None,
) -> DataFrame:
    """Explode `text_col` into one row per distinct substring that could match a needle.

    The candidates replace `text_col`, in a column named `needle_col`, and include every needle the
    text contains. If `word_class` is given (a regex character class that must exclude the space),
    the `whole` column flags substrings that occur at least once with no adjacent word character.
    """
    signatures = _build_signatures(needles, needle_col)
    is_candidate = _matches_signature(needle_col, signatures)
    occurrences = concat(
        *(
            _extract_occurrences(text_col, pattern)
            for pattern in _build_needle_patterns(signatures)
        )
    )
    extracted = texts.withColumn("_found", occurrences).drop(text_col)
    substrings = _strip_context_chars(col("_found"))
    if word_class is None:
        candidates = extracted.withColumn(
            needle_col, explode(array_distinct(substrings))
        )
        return candidates.where(is_candidate).drop("_found")

    def add_whole_word_flag(values: Column, is_whole_word: bool) -> Column:
        flag = lit(is_whole_word).alias("whole")
        return transform(values, lambda value: struct(value.alias(needle_col), flag))

    adjacent_word_regex = rf"\A{word_class}|{word_class}\z"
    whole_words = F.filter("_found", lambda x: ~x.rlike(adjacent_word_regex))
    extracted = extracted.withColumn(
        "_whole", array_distinct(_strip_context_chars(whole_words))
    )
    partial_words = array_except(substrings, "_whole")
    flagged = concat(
        add_whole_word_flag(col("_whole"), True),
        add_whole_word_flag(partial_words, False),
    )
    return (
        extracted.select("*", inline(flagged))
        .where(is_candidate)
        .drop("_found", "_whole")
    )


def substring_join(
    needles: DataFrame,
    needle_col: str,
    texts: DataFrame,
    text_col: str,
    word_class: str | None = None,
) -> DataFrame:
    """Join rows where `text_col` contains `needle_col`. Null and empty values never match.

    A `contains` join condition would run as a nested loop join. Instead, each text is scanned once
    for candidate substrings, which are matched with an equi-join. The cost is proportional to the
    total text length times the number of distinct needle lengths, so this suits short needles.
    """
    candidates = candidate_substrings(texts, text_col, needles, needle_col, word_class)
    return skew_join(needles, candidates, needle_col)
