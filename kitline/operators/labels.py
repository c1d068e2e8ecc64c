"""Label encoding backed by a dictionary table, so columns can have any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, isnull

from kitline.operators.frames import MaterializedFrame, materialize_with_stats
from kitline.operators.joins import skew_safe_join
from kitline.operators.running import with_row_index
from kitline.session import broadcast_limit


def build_label_dictionary(
    rows: DataFrame, columns: Sequence[str]
) -> MaterializedFrame:
    """Assign zero-based codes to the labels of each string column in code-point order, with nulls last.

    Returns ``column_name``, ``label_code``, ``label`` and the ``row_count`` of the label.
    """
    labels = rows.unpivot([], list(columns), "column_name", "label")
    label_counts = labels.groupBy("column_name", "label").agg(
        count("*").alias("row_count")
    )
    indexed = with_row_index(
        label_counts, ["column_name"], [isnull("label"), "label"], "label_code"
    )
    return materialize_with_stats(
        indexed.select("column_name", "label_code", "label", "row_count")
    )


def code_column(column: str) -> str:
    """Return the name of the column that :func:`encode_labels` adds for ``column``."""
    return f"{column}_code"


def encode_labels(
    rows: DataFrame, dictionary: MaterializedFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a label code column for each of ``columns``; labels missing from the dictionary get null."""
    for column in columns:
        entries = dictionary.for_join().where(col("column_name") == column)
        if dictionary.is_small:
            rows = skew_safe_join(rows, _select_label_codes(entries, column), [column])
        else:
            rows = _encode_by_frequency(rows, entries, column)
    return rows


def _encode_by_frequency(rows: DataFrame, entries: DataFrame, column: str) -> DataFrame:
    """Broadcast as many of a column's most frequent labels as fit, and shuffle only the rows with other labels."""
    codes = materialize_with_stats(_select_label_codes(entries, column))
    # Leave 10% headroom, as the frequent labels may be longer than average.
    max_labels = int(
        0.9 * codes.count * broadcast_limit(rows.sparkSession) / max(codes.size, 1)
    )
    if codes.is_small or max_labels < 1:
        return skew_safe_join(rows, codes.for_join(), [column])
    frequent_codes = materialize_with_stats(
        _select_label_codes(
            entries.orderBy(desc("row_count"), "label_code").limit(max_labels), column
        )
    )
    if not frequent_codes.is_small:
        return skew_safe_join(rows, codes.rows, [column])
    partially_encoded = skew_safe_join(rows, frequent_codes.for_join(), [column])
    code_col = code_column(column)
    remaining_rows = skew_safe_join(
        partially_encoded.where(isnull(code_col)).drop(code_col), codes.rows, [column]
    )
    return partially_encoded.where(isnotnull(code_col)).unionByName(remaining_rows)


def _select_label_codes(entries: DataFrame, column: str) -> DataFrame:
    return entries.select(
        col("label").alias(column), col("label_code").alias(code_column(column))
    )
