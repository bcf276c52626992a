"""Parsers for the raw columns of the news catalog, impression log and vector file.

All parsers are column expressions (JVM side, inside whole-stage code generation), so
they run where the data is and never materialise a row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Formats the impression log uses for its time column, tried in this order.
LOG_TIME_FORMATS = ("M/d/yyyy h:mm:ss a", "yyyy-MM-dd HH:mm:ss")

# A labelled impression item of the train and dev logs, and a bare item of the test log.
LABELLED_ITEM = r"^N[0-9]+-[01]$"
BARE_ITEM = r"^N[0-9]+$"

ENTITY_TYPE = T.StructType([
    T.StructField("Label", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("WikidataId", T.StringType()),
    T.StructField("Confidence", T.DoubleType()),
    T.StructField("OccurrenceOffsets", T.ArrayType(T.IntegerType())),
    T.StructField("SurfaceForms", T.ArrayType(T.StringType())),
])
ENTITY_ARRAY_TYPE = T.ArrayType(ENTITY_TYPE)

IMPRESSION_ITEM_TYPE = T.StructType([
    T.StructField("news_id", T.StringType()),
    T.StructField("clicked", T.IntegerType()),
])

VECTOR_WIDTH = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    """Tokens separated by runs of Unicode white space; null or blank text gives []."""
    return F.filter(F.split(F.coalesce(_col(c), F.lit("")), r"(?U)\s+"), lambda t: t != "")


def parse_log_time(c: Column | str) -> Column:
    """Timestamp of a log time string, null when no known format matches."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in LOG_TIME_FORMATS])


def is_log_format_time(c: Column | str) -> Column:
    """True when the string is a valid time in the log's own M/d/yyyy h:mm:ss AM|PM form."""
    c = _col(c)
    shape = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$")
    return F.coalesce(shape & F.try_to_timestamp(c, F.lit(LOG_TIME_FORMATS[0])).isNotNull(),
                      F.lit(False))


def _is_kept_item(token: Column, is_test: Column) -> Column:
    return F.when(is_test, token.rlike(BARE_ITEM)).otherwise(token.rlike(LABELLED_ITEM))


def impression_items(impressions: Column | str, split: Column | str) -> Column:
    """Parse an impression string into ``array<struct<news_id, clicked>>``.

    Train and dev items ``N<digits>-0|1`` give (news_id, clicked); test items
    ``N<digits>`` give clicked null; every other item is dropped.
    """
    is_test = _col(split) == F.lit("test")
    kept = F.filter(whitespace_tokens(impressions), lambda t: _is_kept_item(t, is_test))
    # Kept items have one form, so their parts need no further pattern.
    return F.transform(
        kept,
        lambda t: F.struct(
            F.substring_index(t, "-", 1).alias("news_id"),
            F.when(is_test, F.lit(None).cast("int"))
            .otherwise(F.endswith(t, F.lit("1")).cast("int"))
            .alias("clicked"),
        ),
    )


def dropped_item_count(impressions: Column | str, split: Column | str) -> Column:
    """Number of impression items that do not match the split's item form."""
    is_test = _col(split) == F.lit("test")
    tokens = whitespace_tokens(impressions)
    return F.size(F.filter(tokens, lambda t: ~_is_kept_item(t, is_test)))


def clicked_count(items: Column | str) -> Column:
    return F.size(F.filter(_col(items), lambda i: i["clicked"] == 1))


def is_json_array(c: Column | str) -> Column:
    """True for a syntactically valid JSON array (``json_array_length`` is null otherwise)."""
    return F.json_array_length(_col(c)).isNotNull()


def parse_entities(c: Column | str) -> Column:
    """Entity JSON array parsed to structs; null, '[]' or invalid JSON give []."""
    c = _col(c)
    parsed = F.from_json(c, ENTITY_ARRAY_TYPE)
    return F.when(is_json_array(c) & parsed.isNotNull(), parsed).otherwise(
        F.array().cast(ENTITY_ARRAY_TYPE))


def entity_json_valid(*cols: Column | str) -> Column:
    """False when any of the given entity strings is non-null and not a valid JSON array."""
    checks = [_col(c).isNull() | is_json_array(c) for c in cols]
    out = checks[0]
    for chk in checks[1:]:
        out = out & chk
    return out


def vector_fields(line: Column | str) -> Column:
    """TAB-separated fields of a vector line with trailing empty fields removed."""
    return F.split(F.regexp_replace(_col(line), r"\t+$", ""), "\t")


def vector_width(line: Column | str) -> Column:
    """Number of fields after the id."""
    return F.size(vector_fields(line)) - 1


def vector_numbers_parse(line: Column | str) -> Column:
    """True when every field after the id parses as a number."""
    rest = F.slice(vector_fields(line), 2, 1 << 20)
    return F.forall(rest, lambda x: x.try_cast("double").isNotNull())


def vector_is_valid(line: Column | str, width: int = VECTOR_WIDTH) -> Column:
    """A valid line has exactly ``width`` numbers after the id, all parseable."""
    return (vector_width(line) == width) & vector_numbers_parse(line)


IMPRESSION_PARSE_MODES = ("standard", "skip", "default", "clamp", "strict", "positive")


def impression_items_mode(impressions: Column | str, split: Column | str, mode: str = "standard") -> Column:
    """Impression items under one of the item-parsing conventions of older loaders.

    * standard: as :func:`impression_items` (malformed items dropped).
    * skip: items without exactly one '-' are dropped; a non-integer label fails the job.
    * default: an item without exactly one '-' gives (first part, 0); a non-integer
      label gives ('unknown', 0).
    * clamp: the label is clamped to 0..1; no '-' gives clicked 0; a non-integer label
      gives (item, 0).
    * strict: any item that is not id-label with an integer label fails the job.
    * positive: only items of the form id-label with an integer label are kept;
      clicked = 1 when the label is > 0.
    Test-split items without a label always give clicked null.
    """
    if mode == "standard":
        return impression_items(impressions, split)
    is_test = _col(split) == F.lit("test")
    toks = whitespace_tokens(impressions)

    def parts(t):
        return F.split(t, "-", -1)

    def label(t):
        return parts(t)[1].try_cast("int")

    def one_dash(t):
        return F.size(parts(t)) == 2

    def item(news_id, clicked):
        return F.struct(news_id.alias("news_id"), clicked.cast("int").alias("clicked"))

    def bare_test(t):
        return is_test & ~t.contains("-")

    if mode == "skip":
        kept = F.filter(toks, lambda t: bare_test(t) | one_dash(t))
        return F.transform(kept, lambda t: F.when(bare_test(t), item(t, F.lit(None))).otherwise(
            item(parts(t)[0], F.coalesce(label(t), F.raise_error(F.concat(F.lit("bad impression label: "), t))))))
    if mode == "default":
        return F.transform(toks, lambda t: F.when(bare_test(t), item(t, F.lit(None)))
                           .when(~one_dash(t), item(parts(t)[0], F.lit(0)))
                           .when(label(t).isNull(), item(F.lit("unknown"), F.lit(0)))
                           .otherwise(item(parts(t)[0], label(t))))
    if mode == "clamp":
        return F.transform(toks, lambda t: F.when(bare_test(t), item(t, F.lit(None)))
                           .when(~t.contains("-"), item(t, F.lit(0)))
                           .when(label(t).isNull() | ~one_dash(t), item(t, F.lit(0)))
                           .otherwise(item(parts(t)[0], F.least(F.greatest(label(t), F.lit(0)), F.lit(1)))))
    if mode == "strict":
        return F.transform(toks, lambda t: F.when(bare_test(t), item(t, F.lit(None))).otherwise(
            F.when(one_dash(t) & label(t).isNotNull(), item(parts(t)[0], label(t)))
            .otherwise(F.raise_error(F.concat(F.lit("malformed impression item: "), t)))))
    if mode == "positive":
        kept = F.filter(toks, lambda t: bare_test(t) | (one_dash(t) & label(t).isNotNull()))
        return F.transform(kept, lambda t: F.when(bare_test(t), item(t, F.lit(None))).otherwise(
            item(parts(t)[0], (label(t) > 0).cast("int"))))
    raise ValueError(f"unknown impression parse mode: {mode}")


def text_header_split(text: Column | str) -> Column:
    """Split a request text into (category, title, abstract).

    The category comes from a line ``Category: <name>`` (that line is removed); the
    title is the first remaining line and the abstract the rest (null without one).
    """
    t = F.coalesce(_col(text), F.lit(""))
    category = F.nullif(F.regexp_extract(t, r"(?m)^Category: (.*)$", 1), F.lit(""))
    body = F.regexp_replace(F.regexp_replace(t, r"(?m)^Category: .*(\n|$)", ""), r"^\s+", "")
    title = F.trim(F.substring_index(body, "\n", 1))
    rest = F.when(body.contains("\n"), F.trim(F.regexp_extract(body, r"(?s)^[^\n]*\n(.*)$", 1)))
    return F.struct(category.alias("category"), title.alias("title"), rest.alias("abstract"))


def failing_item(impressions: Column | str, split: Column | str, mode: str) -> Column:
    """First impression item on which ``mode`` fails the job; null when the row parses."""
    parts = lambda t: F.split(t, "-", -1)
    one_dash = lambda t: F.size(parts(t)) == 2
    labelled = lambda t: one_dash(t) & parts(t)[1].try_cast("int").isNotNull()
    bare_test = lambda t: (_col(split) == F.lit("test")) & ~t.contains("-")
    fails = {"skip": lambda t: one_dash(t) & ~labelled(t), "strict": lambda t: ~bare_test(t) & ~labelled(t)}
    if mode not in fails:
        return F.lit(None).cast("string")
    return F.get(F.filter(whitespace_tokens(impressions), fails[mode]), F.lit(0))
