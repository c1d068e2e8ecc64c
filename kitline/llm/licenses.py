"""License detection with ordered signature rules, using only DataFrame functions and no shuffle.

Words are delimited by non-alphanumeric ASCII characters, and matching is case-insensitive for A-Z. A signature is
evaluated only on texts that contain its keywords, so most texts skip signature regexes entirely. The rest are
rewritten as ``<0>first<1>second<`` so that every match includes its word positions.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kitline.llm.frames import let, with_struct_fields

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_RULE_SCHEMA = "rule int, label string, priority int, base boolean, keywords array<string>, regex string"
_INNERMOST_GROUP = re.compile(r"\(([^()]*)\)(?:\?|\{\d+,\d+\})?")


@dataclass(frozen=True)
class LicenseSignature:
    """A ``pattern`` that indicates the license ``label``; see ``license_signatures.txt`` for the syntax.

    Attributes:
        priority: Confidence in a match, from 1 to 100.
        base: Whether matches are counted and the label is reported even when the matches are suppressed.
    """

    label: str
    priority: int
    pattern: str
    base: bool = False

    @property
    def keywords(self) -> list[str]:
        """The two longest words that every match contains, or the same word twice if there is only one."""

        def mask_group(group: re.Match) -> str:
            return (
                " ? "
                if all(choice != choice.strip() for choice in group[1].split("|"))
                else "?"
            )

        masked, num_replaced = self.pattern, 1
        while num_replaced:
            masked, num_replaced = _INNERMOST_GROUP.subn(mask_group, masked)
        words = sorted(
            (word for word in masked.split() if re.fullmatch("[a-z0-9]+", word)),
            key=len,
            reverse=True,
        )
        if not words or "|" in masked:
            raise ValueError(
                f"The pattern {self.pattern!r} needs a word that is outside all brackets and choices."
            )
        return (words * 2)[:2]

    @property
    def regex(self) -> str:
        """The pattern as a regex over text tagged with word positions."""
        return (
            r"<\d+>(?i:"
            + self.pattern.replace(" ", r"<\d+>").replace("~", "[^<]+")
            + ")(?=<)"
        )


BASE_SIGNATURES = (
    LicenseSignature("cc-by", 60, "cc by", base=True),
    LicenseSignature("gpl", 60, "general public license", base=True),
    LicenseSignature("reserved", 40, "all rights reserved", base=True),
)


def load_standard_signatures() -> list[LicenseSignature]:
    """Return the base signatures, followed by those in ``license_signatures.txt``."""
    lines = (
        resources.files(__package__)
        .joinpath("license_signatures.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = (
        line.split(maxsplit=2) for line in lines if line and not line.startswith("#")
    )
    return [
        *BASE_SIGNATURES,
        *(
            LicenseSignature(label, int(priority), pattern)
            for label, priority, pattern in rows
        ),
    ]


def scan_licenses(
    documents: DataFrame, signatures: Sequence[LicenseSignature] | None = None
) -> DataFrame:
    """Detect license statements in the full ``text`` of each row, treating null text as empty.

    Matches are ranked by priority, then length, then order in ``signatures``. A match fully covered by higher-ranked
    matches is suppressed: "Lesser General Public License" is not evidence of the General Public License. Adds:

    - ``detections``: the remaining matches in text order, with zero-based ``first_word`` and ``last_word``;
    - ``labels``: their labels and the ``base_labels``, deduplicated, sorted and comma-separated;
    - ``score``: the highest priority divided by 100, or 0 if nothing matches;
    - ``n_words``, plus a summary of all base matches: their count ``n_base``, their minimum and maximum start
      positions ``first_word`` and ``last_word`` (null if none), and their ``base_labels``.
    """
    signatures = load_standard_signatures() if signatures is None else signatures
    rule_records = [
        {
            **vars(signature),
            "rule": rule_id,
            "keywords": signature.keywords,
            "regex": signature.regex,
        }
        for rule_id, signature in enumerate(signatures)
    ]
    rules = from_json(lit(json.dumps(rule_records)), f"array<struct<{_RULE_SCHEMA}>>")
    keywords = split(
        lit(
            " ".join(
                sorted({word for rule in rule_records for word in rule["keywords"]})
            )
        ),
        " ",
    )
    text = coalesce(col("text").cast("string"), lit(""))

    def filter_rules(found_keywords: Column) -> Column:
        def has_keywords(rule: Column) -> Column:
            return array_contains(found_keywords, rule["keywords"][0]) & array_contains(
                found_keywords, rule["keywords"][1]
            )

        return F.filter(rules, has_keywords)

    def scan(lower_words: Column) -> Column:
        matches = let(
            let(array_intersect(lower_words, keywords), filter_rules),
            lambda rules: _matches(text, rules),
        )
        return let(matches, lambda matches: _build_report(size(lower_words), matches))

    return with_struct_fields(documents, let(_words(lower(text)), scan))


def _matches(text: Column, rules: Column) -> Column:
    """Return all matches of ``rules`` as structs that sort from highest to lowest rank."""
    tagged_words = transform(
        _words(text), lambda word, index: concat(lit("<"), index, lit(">"), word)
    )
    tagged_text = when(size(rules) > 0, concat_ws("", tagged_words, lit("<")))

    def parse_match(rule: Column, match: Column) -> Column:
        first = regexp_extract(match, r"^<(\d+)", 1).cast("long")
        last = regexp_extract(match, r"<(\d+)>[^<]*$", 1).cast("long")
        fields = {
            "weakness": -rule["priority"],
            "shortness": first - last,
            "rule": rule["rule"],
        }
        fields |= {
            "first_word": first,
            "last_word": last,
            "label": rule["label"],
            "base": rule["base"],
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def apply_rule(rule: Column, tagged_text: Column) -> Column:
        return transform(
            regexp_extract_all(tagged_text, rule["regex"], 0),
            lambda match: parse_match(rule, match),
        )

    return let(
        tagged_text,
        lambda tagged: flatten(transform(rules, lambda rule: apply_rule(rule, tagged))),
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Assign each word to the highest-ranked match covering it, and return the matches with at least one word."""

    def expand_to_words(match: Column) -> Column:
        positions = sequence(match["first_word"], match["last_word"])
        return transform(
            positions,
            lambda position: struct(position.alias("word"), match.alias("match")),
        )

    def to_detection(word_match: Column) -> Column:
        fields = [
            word_match["match"][name].alias(name)
            for name in ("first_word", "last_word", "label")
        ]
        return struct(*fields, (-word_match["match"]["weakness"]).alias("priority"))

    best_per_word = _deduplicate_by_key(
        flatten(transform(matches, expand_to_words)),
        lambda word_match: word_match["word"],
    )
    return _deduplicate_by_key(
        transform(best_per_word, to_detection), lambda detection: detection
    )


def _deduplicate_by_key(structs: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the structs and keep the first in each run of equal keys. ``array_distinct`` would compare all pairs."""

    def keep_first_per_key(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, index: (index == 0)
            | (key(item) != key(get(ordered, index - 1))),
        )

    return let(sort_array(structs), keep_first_per_key)


def _build_report(n_words: Column, matches: Column) -> Column:
    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    def build_struct(base_matches: Column, detections: Column) -> Column:
        return struct(
            n_words.cast("long").alias("n_words"),
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches["first_word"]).alias("first_word"),
            array_max(base_matches["first_word"]).alias("last_word"),
            format_labels(base_matches["label"]).alias("base_labels"),
            format_labels(concat(base_matches["label"], detections["label"])).alias(
                "labels"
            ),
            (coalesce(array_max(detections["priority"]), lit(0)) / 100).alias("score"),
            detections.alias("detections"),
        )

    base_matches = F.filter(matches, lambda match: match["base"])
    return let(
        base_matches,
        lambda base: let(
            _suppress_overlapping_matches(matches),
            lambda detections: build_struct(base, detections),
        ),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)
