"""Quality rules that compare each document with its language's reference profile, using only DataFrame functions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    median,
    regexp_extract_all,
    regexp_replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kitline.llm.frames import WORD_PATTERN, let
from kitline.operators.frames import materialize, materialize_with_stats
from kitline.operators.joins import skew_safe_join

_SYMBOL = "[#*$%&|<>]"
# Character classes: uppercase letters, digits, sentence punctuation, and any other non-letter, non-whitespace character.
# The remaining letters and whitespace form two more classes.
_PUNCTUATION = r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，،।"""
_CHARACTER_CLASSES = [
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    f"[{_PUNCTUATION}]",
    rf"[^\s\p{{L}}\p{{M}}\p{{N}}{_PUNCTUATION}]",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 (identical histograms) to 1 (disjoint ones).

    Attributes:
        min_words: Minimum word count; shorter documents are always rejected.
        max_repeat_percent: Maximum percentage of words in repeated trigrams; documents above it are always rejected.
        max_distance: Maximum combined character-class and common-word distance from the language's references. The
            divergences (squared distances) are summed, with a correction for sampling noise in short texts.
        min_words_for_word_distance: Minimum word count for the word distance; shorter texts have too few common words.
        common_words: Number of words in a language's histogram; all other words share one bin.
        max_common_word_chars: Maximum length of a common word, since function words are typically short.
        min_reference_documents: Minimum number of eligible documents needed to build a language's reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.3
    min_words_for_word_distance: int = 64
    common_words: int = 16
    max_common_word_chars: int = 4
    min_reference_documents: int = 5


def judge_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate each row of ``documents`` (``text``, ``lang``) and return its ``carry`` columns with the results.

    Words are delimited by ASCII whitespace. The result columns are:

    - ``n_words``, ``word_chars`` (their code points) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any word
      trigram that occurs more than once);
    - ``base_failed`` (too short or too repetitive) and the overall pass flag ``kept``;
    - the Jensen-Shannon ``character_distance`` and ``word_distance`` from the language's references;
    - the first ``reason`` for rejection: ``short``, ``repetitive`` or ``divergent``.

    References are computed from the full input. The character reference is the median over documents that pass the
    base rules, so it is robust to outliers. The word reference pools those that are also close to that median.

    Null text is treated as empty. A distance is null, and never causes rejection, if the document is too short for
    it or its language has no reference. Documents without a language are compared with each other by characters
    only. Duplicate rows are all counted and get identical results. Document frequency ties are broken by code point.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    df = documents.select(
        struct(*carry).alias("carried"), col("lang").cast("string"), text.alias("text")
    )
    profiles = _build_profiles(
        skew_safe_join(
            df,
            materialize_with_stats(_find_common_words(df, rules)).for_join(),
            ["lang"],
        ),
        rules,
    )

    measures = col("measures")
    is_short = measures["n_words"] < rules.min_words
    is_repetitive = (
        100 * measures["n_repeat_words"]
        > rules.max_repeat_percent * measures["n_words"]
    )
    profiles = materialize(profiles.withColumn("base_failed", is_short | is_repetitive))

    def with_reference(
        df: DataFrame, is_eligible: Column, name: str, bins: list[Column]
    ) -> DataFrame:
        references = (
            df.where(is_eligible)
            .groupBy("lang")
            .agg(array(*bins).alias(name), F.count("*").alias("documents"))
        )
        valid_references = references.where(
            col("documents") >= rules.min_reference_documents
        ).drop("documents")
        return skew_safe_join(
            df, materialize_with_stats(valid_references).for_join(), ["lang"]
        )

    # Round proportions to thousandths so that the exact median keeps at most 1,001 counts per task.
    characters = col("characters")
    proportions = [
        1000 * try_divide(characters[index], _array_sum(characters))
        for index in range(len(_CHARACTER_CLASSES) + 2)
    ]
    base_passed = ~col("base_failed")
    profiles = with_reference(
        profiles,
        base_passed,
        "usual_characters",
        [median(rint(proportion)) for proportion in proportions],
    )
    character_distance = when(
        ~is_short, jensen_shannon_distance(characters, col("usual_characters"))
    )
    profiles = profiles.withColumn("character_distance", character_distance)

    pooled_counts = [
        F.sum(coalesce(get("words", index), lit(0)))
        for index in range(rules.common_words + 1)
    ]
    is_inlier = base_passed & (col("character_distance") <= rules.max_distance / 2)
    profiles = with_reference(profiles, is_inlier, "usual_words", pooled_counts)
    has_enough_words = measures["n_words"] >= rules.min_words_for_word_distance
    word_distance = when(
        has_enough_words, jensen_shannon_distance(col("words"), col("usual_words"))
    )
    profiles = profiles.withColumn("word_distance", word_distance)

    # The expected divergence of a finite sample from its own distribution (Grosse et al., 2002).
    sampling_bias = try_divide(
        lit(rules.common_words / (8 * math.log(2))), measures["n_words"]
    )
    divergence = col("character_distance") ** 2 + greatest(
        col("word_distance") ** 2 - sampling_bias, lit(0.0)
    )
    reason = (
        when(is_short, "short")
        .when(is_repetitive, "repetitive")
        .when(divergence > rules.max_distance**2, "divergent")
    )
    check_columns = [
        "base_failed",
        reason.isNull().alias("kept"),
        "character_distance",
        "word_distance",
    ]
    results = profiles.select(
        "carried", "measures.*", *check_columns, reason.alias("reason")
    )
    result_columns = results.columns[1:]
    passthrough_columns = [
        col("carried")[name].alias(name)
        for name in carry
        if name.lower() not in result_columns
    ]
    return results.select(*passthrough_columns, *result_columns)


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays of counts; null if either is null or all zeros."""

    def normalize(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: when(
                total > 0, transform(counts, lambda count: count / total)
            ),
        )

    def bin_divergence(p: Column, q: Column) -> Column:
        mixture = (coalesce(p, lit(0.0)) + coalesce(q, lit(0.0))) / 2
        return sum(
            when(prob > 0, prob * log(prob / mixture)).otherwise(0.0) for prob in (p, q)
        )

    divergence = _array_sum(
        zip_with(normalize(first), normalize(second), bin_divergence)
    ) / (2 * math.log(2))
    return sqrt(F.abs(divergence))


def _find_common_words(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return hashes of each language's top short words by document frequency. Tasks emit only their local top-k."""
    short_words = regexp_extract_all(
        "text", lit(rf"(?<!\S)\S{{1,{rules.max_common_word_chars}}}+(?!\S)"), 0
    )
    doc_words = df.where("lang IS NOT NULL").select(
        "lang", explode(array_distinct(short_words)).alias("word")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        doc_words.groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .where(col("rank") <= rules.common_words)
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list(xxhash64("word"))).alias("common")
    )


def _build_profiles(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace each ``text`` with its ``measures`` and its ``characters`` and ``words`` histograms.

    Spark interprets expressions inside higher-order functions. Each array therefore gets its own column so that
    downstream expressions can use code generation.
    """
    text = col("text")
    words = col("words")
    hashes = col("hashes")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip lowercase ASCII letters and spaces first: they make up most text and match none of the class patterns.
    remaining_chars = regexp_replace(text, "[a-z ]+", "")
    tokenized = (
        df.withColumns(
            {
                "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
                "lines": lines,
                "rest": remaining_chars,
            }
        )
        .withColumn("word_chars", length(concat_ws("", words)))
        .withColumn(
            "classes",
            array(
                *[
                    _count_characters(col("rest"), char_class)
                    for char_class in _CHARACTER_CLASSES
                ]
            ),
        )
        .withColumn("hashes", transform(words, lambda word: xxhash64(word)))
    )

    counts = {
        "n_words": size(words),
        "word_chars": col("word_chars"),
        "n_symbols": _count_characters(col("rest"), _SYMBOL),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": when(
            size(words) > 3, _count_repeated_words(words, hashes)
        ).otherwise(0),
    }
    common_word_counts = [
        size(hashes) - size(array_remove(hashes, get("common", n)))
        for n in range(rules.common_words)
    ]
    whitespace_count = length(text) - col("word_chars")
    return tokenized.select(
        "carried",
        "lang",
        struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        ).alias("measures"),
        array_append(
            _prepend_remainder_bin(col("classes"), col("word_chars")), whitespace_count
        ).alias("characters"),
        _prepend_remainder_bin(
            when(isnotnull("common"), array_compact(array(*common_word_counts))),
            size(words),
        ).alias("words"),
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the word positions covered by repeated trigrams.

    Integers sort much faster than strings, so each trigram is first encoded as a 32-bit hash with its start position
    in the low bits. Only trigrams with matching hashes are compared word by word.
    """

    def encode_trigram(first: Column, start: Column) -> Column:
        second, third = (
            shiftleft(hashes[start + offset], 16 * offset) for offset in (1, 2)
        )
        return (
            first.bitwiseXOR(second)
            .bitwiseXOR(third)
            .bitwiseAND(-(2**32))
            .bitwiseOR(start)
        )

    def decode_trigram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *[words[start + offset] for offset in range(3)]).alias(
                "text"
            ),
            start.alias("at"),
        )

    trigrams = transform(F.slice(hashes, 1, size(hashes) - 2), encode_trigram)
    candidates = array_distinct(
        _find_duplicates(
            trigrams, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
        )
    )
    repeats = _find_duplicates(
        transform(candidates, decode_trigram),
        lambda left, right: left["text"] == right["text"],
    )
    positions = transform(
        array_distinct(repeats["at"]), lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the values and return both elements of each adjacent pair that satisfies ``is_match``."""

    def collect_pairs(ordered: Column) -> Column:
        def match_next(current: Column, index: Column) -> Column:
            next_value = get(ordered, index + 1)
            return when(is_match(current, next_value), array(current, next_value))

        return flatten(array_compact(transform(ordered, match_next)))

    return let(sort_array(values), collect_pairs)


def _count_characters(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}+", ""))


def _prepend_remainder_bin(counts: Column, total: Column) -> Column:
    """Prepend a bin holding ``total`` minus the sum of ``counts``."""
    return let(
        counts,
        lambda counts: array_prepend(counts, (total - _array_sum(counts)).cast("int")),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
