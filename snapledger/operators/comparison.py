"""Comparing each snapshot with its predecessor.

The row comparison is a bag difference (``EXCEPT ALL``) between consecutive
snapshots, projected on the compared columns.  Instead of one difference per
pair, all pairs are compared in one aggregation:

1. every row of a snapshot is emitted once for the pair in which it is the
   current side and once for the pair in which it is the previous side
   (only pairs with equal column-name sets take part);
2. grouping by (pair, every compared column) counts each distinct projected
   row on both sides: ``n_prev`` and ``n_cur``;
3. grouping by pair sums the positive excesses into ``n_removed`` and
   ``n_added``.

Step 2 groups on the real column values, so NULL equals NULL, NaN equals NaN
and -0.0 equals 0.0, as Spark's grouping normalises them.  Identical rows
collapse in the map-side partial aggregation, so a group of copies, however
large, never lands whole in one task.  The plan is two shuffles for any number
of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.types import type_family
from snapledger.operators.discovery import snapshot_table_name
from snapledger.operators.snapshots import has_flag, listed_flags, scan_snapshots
from snapledger.profiles import SnapshotProfile
from snapledger.session import checked_broadcast

INITIAL_VERSION = "INITIAL_VERSION"
SCHEMA_CHANGED = "SCHEMA_CHANGED"
DATA_CHANGED = "DATA_CHANGED"
UNCHANGED = "UNCHANGED"

PAIR = ["state", "year", "token"]


def compared_output_columns(profile: SnapshotProfile,
                            ignore: tuple[str, ...] | None = None) -> list[str]:
    """Published names of the columns a row comparison looks at."""
    ignored = profile.ignored_columns if ignore is None else ignore
    return [profile.output_name(c) for c in profile.column_names if c not in ignored]


def require_comparable_types(catalog: DataFrame, lake_columns: DataFrame,
                             profile: SnapshotProfile) -> None:
    """Fail when a snapshot and its predecessor store a compared column incompatibly.

    Types of one family (integers, other numbers, texts) are compared by value;
    others must be equal.  Ignored columns and those compared as text are free.
    """
    free = [*profile.ignored_columns, *profile.text_columns]
    families = lake_columns.where(~F.col("column_name").isin(*free)).select(
        F.col("table_schema").alias("state"), "table_name", "column_name",
        type_family(F.col("column_type")).alias("family"), "column_type")
    pairs = catalog.where("comparable").select(
        "state", "table_name", snapshot_table_name(profile, F.col("year"), F.col("prev_token"))
        .alias("prev_name"))
    before = families.select("state", F.col("table_name").alias("prev_name"), "column_name",
                             F.col("family").alias("prev_family"),
                             F.col("column_type").alias("prev_type"))
    bad = (pairs.join(families, ["state", "table_name"])
           .join(before, ["state", "prev_name", "column_name"])
           .where("family != prev_family").orderBy("state", "table_name", "column_name")
           .limit(5).collect())
    if bad:
        raise ValueError("columns can't be compared: " + ", ".join(
            f'{r.column_name} of "{r.state}".{r.table_name} ({r.column_type}, before {r.prev_type})'
            for r in bad))


def comparable_rows(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile,
                    ignore: tuple[str, ...] | None = None) -> DataFrame:
    """Scanned rows projected for comparison, with the pairs they take part in.

    Columns compared as text are cast to string; ignored columns are dropped.
    Each output row carries ``pair_token`` (the current token of the pair) and
    ``side`` (0 for the current snapshot, 1 for the previous one).
    """
    scanned = scan_snapshots(rows, catalog, profile, keep=("as_current", "as_previous"))
    scanned = scanned.where(F.col("as_current").isNotNull() | F.col("as_previous").isNotNull())
    cols = []
    for c in compared_output_columns(profile, ignore):
        source = next(p for p in profile.column_names if profile.output_name(p) == c)
        value = F.col(c).cast("string") if source in profile.text_columns else F.col(c)
        cols.append(value.alias(c))
    roles = F.filter(
        F.array(F.struct(F.col("as_current").alias("pair_token"), F.lit(0).alias("side")),
                F.struct(F.col("as_previous").alias("pair_token"), F.lit(1).alias("side"))),
        lambda r: r["pair_token"].isNotNull())
    return (
        scanned.select("state", "year", F.explode(roles).alias("role"), *cols)
        .select("state", "year", F.col("role.pair_token").alias("pair_token"),
                F.col("role.side").alias("side"), *[F.col(c) for c in
                                                     compared_output_columns(profile, ignore)])
    )


def paired_row_counts(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile,
                      ignore: tuple[str, ...] | None = None) -> DataFrame:
    """Per comparable pair and distinct projected row: ``n_prev`` and ``n_cur``.

    Output columns: state, year, token (of the pair's current snapshot),
    the compared columns, n_prev, n_cur.
    """
    cols = compared_output_columns(profile, ignore)
    return (
        comparable_rows(rows, catalog, profile, ignore)
        .groupBy("state", "year", "pair_token", *cols)
        .agg(F.sum(F.col("side")).cast("bigint").alias("n_prev"),
             F.sum(1 - F.col("side")).cast("bigint").alias("n_cur"))
        .withColumnRenamed("pair_token", "token")
    )


def pair_change_counts(counts: DataFrame) -> DataFrame:
    """Per pair: ``n_removed`` and ``n_added``, the excess multiplicities."""
    return (
        counts.groupBy(*PAIR)
        .agg(F.sum(F.greatest(F.col("n_prev") - F.col("n_cur"), F.lit(0))).cast("bigint")
             .alias("n_removed"),
             F.sum(F.greatest(F.col("n_cur") - F.col("n_prev"), F.lit(0))).cast("bigint")
             .alias("n_added"))
    )


def classify_versions(catalog: DataFrame, changes: DataFrame, symmetric: bool = False) -> DataFrame:
    """Label every snapshot against its predecessor.

    No predecessor gives INITIAL_VERSION; different column-name sets give
    SCHEMA_CHANGED; otherwise DATA_CHANGED when some row occurs more often in
    the predecessor (or, with ``symmetric``, when the bags differ at all),
    else UNCHANGED.  Counts are 0 for the first two labels; a comparable pair
    with no rows on either side has counts 0 too.
    """
    joined = catalog.select(*PAIR, "prev_token", "comparable", "schema_changed").join(
        changes, PAIR, "left")
    removed = F.when(F.col("comparable"), F.coalesce("n_removed", F.lit(0))).otherwise(0)
    added = F.when(F.col("comparable"), F.coalesce("n_added", F.lit(0))).otherwise(0)
    changed = (removed > 0) | (added > 0) if symmetric else (removed > 0)
    label = (
        F.when(F.col("prev_token").isNull(), F.lit(INITIAL_VERSION))
        .when(F.col("schema_changed"), F.lit(SCHEMA_CHANGED))
        .when(changed, F.lit(DATA_CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(*PAIR, "prev_token", label.alias("previous_version_comparison"),
                         removed.cast("bigint").alias("n_removed"),
                         added.cast("bigint").alias("n_added"))


def classify_snapshots(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile,
                       symmetric: bool = False,
                       ignore: tuple[str, ...] | None = None) -> DataFrame:
    """Scan, compare and label: one row per discovered snapshot."""
    counts = paired_row_counts(rows, catalog, profile, ignore)
    return classify_versions(catalog, pair_change_counts(counts), symmetric)


def schema_diff(catalog: DataFrame) -> DataFrame:
    """Column names added and removed for every snapshot with a predecessor."""
    return (
        catalog.where(F.col("prev_token").isNotNull())
        .select(*PAIR, "prev_token", "schema_changed",
                F.array_sort(F.array_except("column_names", "prev_column_names")).alias("added"),
                F.array_sort(F.array_except("prev_column_names", "column_names")).alias("removed"))
    )


def _json_member(name: str, value: F.Column) -> F.Column:
    """``"name":value`` as JSON text, null written as null."""
    doc = F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"})
    return doc.substr(F.lit(2), F.length(doc) - 2)


def row_changes(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """The rows removed and added between consecutive snapshots with equal columns.

    One row per pair, side and distinct projected row whose multiplicity
    differs: ``side`` is 'removed' with ``n`` the excess in the predecessor, or
    'added' with ``n`` the excess in the current snapshot.  ``row_json`` is a
    JSON object of the snapshot's listed, compared columns under their own
    names.
    """
    counts = paired_row_counts(rows, catalog, profile).where(F.col("n_prev") != F.col("n_cur"))
    flags = listed_flags(catalog, profile)
    lookup = checked_broadcast(catalog.select(*PAIR, "prev_token", *flags))
    joined = counts.join(lookup, PAIR, "inner")
    types = dict(profile.data_columns)
    members = []
    for c in profile.compared_columns:
        value = F.col(profile.output_name(c))
        if types[c] == "float":
            # Written through double so the text is the stored value exactly.
            value = value.cast("double")
        members.append(F.when(F.col(has_flag(c)), _json_member(c, value)))
    row_json = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    diff = F.col("n_prev") - F.col("n_cur")
    return joined.select(
        *PAIR, "prev_token",
        F.when(diff > 0, F.lit("removed")).otherwise(F.lit("added")).alias("side"),
        row_json.alias("row_json"),
        F.abs(diff).cast("bigint").alias("n"))


def jaccard_similarity(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Jaccard index of the distinct projected rows of each comparable pair.

    Computed exactly from the paired counts: |A and B| / |A or B|, 1.0 when
    both snapshots are empty.
    """
    counts = paired_row_counts(rows, catalog, profile)
    sizes = counts.groupBy(*PAIR).agg(
        F.count_if((F.col("n_prev") > 0) & (F.col("n_cur") > 0)).alias("n_both"),
        F.count(F.lit(1)).alias("n_any"))
    pairs = catalog.where("comparable").select(*PAIR, "prev_token")
    joined = pairs.join(sizes, PAIR, "left")
    jaccard = F.when(F.coalesce("n_any", F.lit(0)) == 0, F.lit(1.0)).otherwise(
        F.col("n_both").cast("double") / F.col("n_any").cast("double"))
    return joined.select(*PAIR, "prev_token", jaccard.alias("jaccard"))


def _canonical(value: F.Column, dtype: str) -> F.Column:
    """A value as comparable text: -0.0 folds onto 0.0 for floating columns."""
    if dtype in ("double", "float"):
        value = F.when(value == 0, F.lit(0.0).cast(dtype)).otherwise(value)
    return value


def segment_changes(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Per pair and road segment: 'added', 'removed' or 'modified', and which columns changed.

    Segments group by ``tmc`` (exact text; a null tmc is its own group).
    ``changed_columns`` lists, in byte order, the compared columns whose set of
    distinct values for the segment differs between the two snapshots (null
    counts as a value); it is empty for added and removed segments and for
    changes of multiplicity only.

    Only the distinct rows of modified segments are unfolded into one row per
    column, so the cost follows the number of changes, not the data.  Hot
    segments are handled by the map-side partial aggregations and by AQE's
    skew-join splitting in the one join on (pair, tmc).
    """
    counts = paired_row_counts(rows, catalog, profile)
    per_segment = (
        counts.groupBy(*PAIR, "tmc")
        .agg(F.bool_or(F.col("n_prev") > 0).alias("in_prev"),
             F.bool_or(F.col("n_cur") > 0).alias("in_cur"),
             F.bool_or(F.col("n_prev") != F.col("n_cur")).alias("differs"))
        .where("differs")
        .select(*PAIR, "tmc",
                F.when(~F.col("in_prev"), F.lit("added"))
                .when(~F.col("in_cur"), F.lit("removed"))
                .otherwise(F.lit("modified")).alias("change"))
    )
    modified = per_segment.where(F.col("change") == "modified").select(*PAIR, "tmc")
    types = dict(profile.data_columns)
    value_cols = [c for c in profile.compared_columns if c != "tmc"]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.to_json(F.struct(_canonical(F.col(profile.output_name(c)), types[c])
                                    .alias("v")),
                           {"ignoreNullFields": "false"}).alias("value"))
        for c in value_cols])
    # The segment key is compared null-safely: a null tmc is a segment too.
    on_segment = [counts[c] == modified[c] for c in PAIR] + [
        counts["tmc"].eqNullSafe(modified["tmc"])]
    column_changes = (
        counts.join(modified, on_segment, "left_semi")
        .select(*PAIR, "tmc", (F.col("n_prev") > 0).alias("p"), (F.col("n_cur") > 0).alias("c"),
                F.explode(cells).alias("cell"))
        .groupBy(*PAIR, "tmc", F.col("cell.column").alias("column"), F.col("cell.value"))
        .agg(F.bool_or("p").alias("p"), F.bool_or("c").alias("c"))
        .where(F.col("p") != F.col("c"))
        .groupBy(*PAIR, "tmc")
        .agg(F.array_sort(F.collect_set("column")).alias("changed_columns"))
    )
    # Segments are joined back null-safely, since a null tmc is a group too.
    joined = per_segment.alias("s").join(
        column_changes.alias("k"),
        [F.col("s.state") == F.col("k.state"), F.col("s.year") == F.col("k.year"),
         F.col("s.token") == F.col("k.token"), F.col("s.tmc").eqNullSafe(F.col("k.tmc"))],
        "left")
    prev = checked_broadcast(catalog.select(*PAIR, "prev_token"))
    return (
        joined.select("s.state", "s.year", "s.token", "s.tmc", "s.change",
                      F.coalesce(F.col("k.changed_columns"), F.array().cast("array<string>"))
                      .alias("changed_columns"))
        .join(prev, PAIR, "inner")
        .select(*PAIR, "prev_token", "tmc", "change", "changed_columns")
    )
