"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are normalised to templates, in which those tokens become typed placeholders (slots) and
all others are lowercased. Matching template windows are found with a hash join. A match with
different slot values counts only if the substitutions are consistent. Only DataFrame operations
are used.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split_part,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from changeflow.runtime import materialize

# Above this size only the index keys are broadcast. If they exceed it too, nothing is broadcast.
MAX_BROADCAST_BYTES = 64 << 20
# Minimum number of non-slot tokens per window. With fewer, any table of numbers would match.
MIN_FIXED_TOKENS = 3

# English number words, and units of money, time, length, mass and volume.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNITS = """
    $ € £ ¥ % percent cent cents dollar dollars euro euros yen
    second seconds minute minutes hour hours day days week weeks month months year years
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons degree degrees
""".split()

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++){0,8}|\p{N}++|[%\p{Sc}]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"
_LOWER_CASE_PATTERN = r"^\p{Ll}"


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    An item matches if shared windows cover ``min_tokens`` of its tokens, or half of them. An item
    shorter than ``window`` must appear in full. ``matched_tokens`` and ``item_share`` measure the
    overlap, and ``reparameterised`` indicates that part of it matched only with different slot
    values.

    Case, punctuation and whitespace are ignored. Null and empty texts never match, nor do items
    with fewer than ``MIN_FIXED_TOKENS`` fixed tokens. Rows that share an id, including null, are
    treated as one document or item. Documents are never truncated.
    """
    index = materialize(_build_item_windows(benchmark, window), "item-windows")
    size_bytes = F.sum(octet_length(to_json("slots")) + 64).alias("bytes")
    width_stats = (
        index.groupBy("width").agg(size_bytes, count("*").alias("keys")).collect()
    )
    doc_windows = _build_document_windows(
        docs, [row.width for row in width_stats] or [window]
    )
    if sum(row.bytes for row in width_stats) <= MAX_BROADCAST_BYTES:
        index = broadcast(index)
    elif sum(8 * row["keys"] for row in width_stats) <= MAX_BROADCAST_BYTES:
        doc_windows = doc_windows.join(
            broadcast(index.select("key")), "key", "left_semi"
        )
    matches = doc_windows.join(index, "key")

    group_cols = ["doc_id", "item_id", "reading", "item_tokens"]
    coverage = (
        _filter_consistent_windows(matches, group_cols)
        .withColumn("token", explode(expr("sequence(item_at, item_at + width - 1)")))
        .groupBy(*group_cols)
        .agg(
            size(collect_set("token")).alias("matched_tokens"),
            size(collect_set(when(col("verbatim"), col("token")))).alias("verbatim"),
        )
        .where(col("matched_tokens") >= least(lit(min_tokens), col("item_tokens") / 2))
    )
    return coverage.groupBy("doc_id", "item_id").agg(
        F.max("matched_tokens").alias("matched_tokens"),
        F.max(col("matched_tokens") / col("item_tokens")).alias("item_share"),
        (F.max("verbatim") < F.max("matched_tokens")).alias("reparameterised"),
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest match, if any, per row."""
    details = struct("item_id", "matched_tokens", "item_share", "reparameterised")
    longest_match = min_by(details, struct(-col("matched_tokens"), "item_id"))
    match_summary = matches.groupBy(col("doc_id").alias("leaked_id")).agg(
        count("*").alias("n_items"), longest_match.alias("longest")
    )
    joined = docs.select("doc_id").join(
        match_summary, expr("doc_id <=> leaked_id"), "left"
    )
    return joined.selectExpr(
        "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "longest.*"
    ).fillna(
        {"n_items": 0, "matched_tokens": 0, "item_share": 0.0, "reparameterised": False}
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match. With few matches, texts are not shuffled."""
    matched_ids = materialize(matches.select("doc_id").distinct(), "leaked")
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``tokens`` array and a parallel, normalised ``template`` array.

    A capitalised word counts as a name only if a lowercase word is nearby, which excludes
    title-case headings.
    """

    def normalise_token(lowered: Column, pos: Column) -> Column:
        token = get("tokens", pos)
        lowercase_nearby = (
            get("tokens", pos + offset).rlike(_LOWER_CASE_PATTERN)
            for offset in (1, -1, 2, -2)
        )
        return (
            when(lowered.isin(UNITS), _UNIT)
            .when(lowered.isin(NUMBER_WORDS) | lowered.between("0", "9~"), _NUMBER)
            .when(
                (token != lowered)
                & token.rlike(_CAPITALISED_PATTERN)
                & reduce(or_, lowercase_nearby),
                _NAME,
            )
            .otherwise(lowered)
        )

    tokens = regexp_extract_all(col("text").cast("string"), lit(_TOKEN_PATTERN), 0)
    template = transform(
        transform("tokens", lambda token: lower(token)), normalise_token
    )
    return df.withColumn("tokens", tokens).withColumn("template", template).drop("text")


def _window_starts(width: Column) -> Column:
    last_start = size("template") - width
    return explode(when(last_start >= 0, sequence(lit(0), last_start)))


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each benchmark window's join ``key``, with the item's original values in ``slots``.

    Names are detected by capitalisation, which is lost in an all-uppercase or all-lowercase copy.
    Each item therefore also has a lowercase variant (``reading``), in which names are fixed tokens.
    """
    text = col("text").cast("string")
    variants = benchmark.select(
        "item_id", explode(array(text, lower(text))).alias("text")
    )
    variants = variants.distinct().withColumn("reading", xxhash64("text"))
    windows = (
        _with_template(variants)
        .withColumn("width", least(size("template"), lit(window)))
        .withColumn("item_at", _window_starts(col("width")))
    )
    window_template = F.slice("template", col("item_at") + 1, col("width"))
    tokens = transform(
        window_template,
        lambda kind, offset: struct(
            offset.alias("offset"),
            kind.alias("kind"),
            lower(get("tokens", col("item_at") + offset)).alias("value"),
        ),
    )
    return windows.select(
        xxhash64(window_template).alias("key"),
        "item_id",
        "reading",
        size("template").alias("item_tokens"),
        "item_at",
        "width",
        F.filter(tokens, lambda token: token.kind.isin(_NUMBER, _NAME, _UNIT)).alias(
            "slots"
        ),
    ).where(col("width") - size("slots") >= MIN_FIXED_TOKENS)


def _build_document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the join ``key`` and token offset (``at``) of every window of the given widths.

    A window keeps only its own text (``wording``), so its size is independent of document length.
    """

    def window_elements(column: str, width: int) -> list[Column]:
        return [get(column, col("at") + offset) for offset in range(width)]

    def join_key(width: int) -> Column:
        return xxhash64(*window_elements("template", width))

    windows = (
        _with_template(docs.select("doc_id", "text"))
        .withColumn("at", _window_starts(lit(min(widths))))
        .withColumn("wording", concat_ws(" ", *window_elements("tokens", max(widths))))
    )
    if len(widths) == 1:
        return windows.withColumn("key", join_key(*widths))
    keys = (
        when(col("at") + width <= size("template"), join_key(width)) for width in widths
    )
    return windows.withColumn("key", explode(array(*keys)))


def _filter_consistent_windows(
    matches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Keep matches that are verbatim or belong to an alignment with consistent substitutions.

    An alignment groups the matches that place the item at the same document offset, so it has at
    most one match per item window. It is consistent if each of the item's values always maps to
    the same replacement, and no two names share a replacement.
    """
    bindings = transform(
        "slots",
        lambda slot: struct(
            slot.kind.alias("kind"),
            slot.value.alias("value"),
            lower(split_part("wording", lit(" "), slot.offset + 1)).alias("stand_in"),
        ),
    )
    is_verbatim = forall("bindings", lambda binding: binding.value == binding.stand_in)
    alignments = (
        matches.withColumn("bindings", bindings)
        .groupBy(*group_cols, "width", (col("at") - col("item_at")).alias("shift"))
        .agg(
            collect_set(struct("item_at", is_verbatim.alias("verbatim"))).alias(
                "windows"
            ),
            array_distinct(flatten(collect_set("bindings"))).alias("bindings"),
        )
    )
    names = F.filter("bindings", lambda binding: binding.kind == _NAME)
    is_consistent = _all_distinct(col("bindings.value")) & _all_distinct(
        names["stand_in"]
    )
    windows = alignments.select(
        *group_cols, "width", is_consistent.alias("consistent"), inline("windows")
    )
    return windows.where("consistent OR verbatim")


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
