"""Entity operators: long form, presence, confidence, types, co-occurrence, graph.

Entities live as JSON arrays on each article.  They are parsed once into structs and
flattened with ``posexplode``; counts then run as grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.parsing import parse_entities
from newslens.operators.behaviors import safe_ratio
from newslens.operators.news import articles
from newslens.operators.stats import binned_counts, summary_columns

CONFIDENCE_BINS = [(0, 0.25), (0.25, 0.5), (0.5, 0.75), (0.75, 0.9), (0.9, 0.95),
                   (0.95, 0.99), (0.99, 1.0)]
CONFIDENCE_LABELS = ["0-0.25", "0.25-0.5", "0.5-0.75", "0.75-0.9", "0.9-0.95", "0.95-0.99",
                     "0.99-1.0"]

# What the one-letter entity types stand for.
ENTITY_TYPES = {
    "P": "Person", "O": "Organization", "L": "Location", "G": "Geo-political entity", "C": "Concept",
    "M": "Medical", "F": "Facility", "N": "Natural feature", "U": "Unknown", "S": "Event",
    "W": "Work of art", "B": "Brand", "H": "Historical event/person", "K": "Book", "V": "Video",
    "J": "Journal", "R": "Research/Scientific term", "A": "Astronomical object", "I": "Invention/Technology",
}

# Political keywords matched as substrings of lower-cased entity labels.
POLITICAL_LABEL_KEYWORDS = (
    "president", "senator", "congress", "parliament", "minister", "governor", "election",
    "campaign", "vote", "ballot", "democrat", "republican", "party", "government",
    "administration", "policy", "political", "candidate", "legislation", "senate",
    "representative", "constitution", "court", "justice", "federal", "law", "regulation",
    "treaty", "diplomat",
)


def entity_arrays(news_raw: DataFrame) -> DataFrame:
    """One row per article: news_id, title, abstract, parsed title/abstract entity arrays."""
    return articles(news_raw, "title", "abstract", "title_entities", "abstract_entities").select(
        "news_id", "title", "abstract",
        parse_entities("title_entities").alias("te"),
        parse_entities("abstract_entities").alias("ae"))


def source_arrays(news_raw: DataFrame) -> DataFrame:
    """One row per (article, source): news_id, source, text, ents."""
    return entity_arrays(news_raw).select(
        "news_id",
        F.inline(F.array(
            F.struct(F.lit("title").alias("source"), F.col("title").alias("text"),
                     F.col("te").alias("ents")),
            F.struct(F.lit("abstract").alias("source"), F.col("abstract").alias("text"),
                     F.col("ae").alias("ents")))))


def mentions(news_raw: DataFrame) -> DataFrame:
    """One row per entity mention: news_id, source, text, position, e (the entity struct)."""
    return source_arrays(news_raw).select(
        "news_id", "source", "text", F.posexplode("ents").alias("position", "e"))


def entities_long(news_raw: DataFrame) -> DataFrame:
    return mentions(news_raw).select(
        "news_id", "source", "position",
        F.col("e.Label").alias("label"), F.col("e.Type").alias("type"),
        F.col("e.WikidataId").alias("wikidata_id"), F.col("e.Confidence").alias("confidence"),
        F.col("e.OccurrenceOffsets").alias("occurrence_offsets"),
        F.col("e.SurfaceForms").alias("surface_forms"))


def entity_presence(news_raw: DataFrame) -> DataFrame:
    counts = source_arrays(news_raw).select("source", F.size("ents").alias("n"))
    return counts.groupBy("source").agg(
        F.avg("n").alias("mean_count"), F.median("n").cast("double").alias("median_count"),
        F.max("n").cast("int").alias("max_count"),
        F.count_if(F.col("n") > 0).alias("with_any"),
        (100.0 * F.count_if(F.col("n") > 0) / F.count(F.lit(1))).alias("pct_with_any"))


def entity_confidence(news_raw: DataFrame) -> DataFrame:
    spark = news_raw.sparkSession
    conf = mentions(news_raw).select(F.col("e.Confidence").alias("c"))
    stats = conf.agg(*summary_columns(F.col("c"))).unpivot(
        [], ["mean", "median", "min", "max", "std"], "name", "value")
    bins = binned_counts(spark, conf, "c", CONFIDENCE_BINS, "count", CONFIDENCE_LABELS)
    return (stats.select(F.lit("stat").alias("kind"), "name", "value")
            .unionByName(bins.select(F.lit("bin").alias("kind"), F.col("label").alias("name"),
                                     F.col("count").cast("double").alias("value"))))


def entity_types(news_raw: DataFrame) -> DataFrame:
    counts = (mentions(news_raw).where(F.col("e.Type").isNotNull())
              .groupBy(F.col("e.Type").alias("type")).agg(F.count(F.lit(1)).alias("mentions")))
    return counts.withColumn(
        "pct", F.round(100.0 * F.col("mentions") / F.sum("mentions").over(Window.partitionBy()), 2))


def label_pairs(news_raw: DataFrame) -> DataFrame:
    """(entity1, entity2, n) pair counts per title or abstract array, labels ordered.

    Each array is reduced in place (no shuffle) to its distinct labels with their
    multiplicities; pairs of distinct labels then carry the product of the two counts
    (k*(k-1)/2 for a label paired with itself), so repeated labels never multiply rows.
    """
    labels = F.filter(F.transform("ents", lambda e: e["Label"]), lambda x: x.isNotNull())
    per_array = source_arrays(news_raw).select(labels.alias("labels")).select(
        F.transform(F.array_sort(F.array_distinct("labels")),
                    lambda l: F.struct(l.alias("label"),
                                       F.size(F.filter("labels", lambda x: x == l)).alias("k")))
        .alias("ls"))
    ls = F.col("ls")
    pairs = per_array.where(F.size("ls") > 0).select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("ls") - 1),
        lambda i: F.transform(
            F.sequence(i, F.size("ls") - 1),
            lambda j: F.struct(
                ls[i]["label"].alias("entity1"), ls[j]["label"].alias("entity2"),
                F.when(i == j, ls[i]["k"] * (ls[i]["k"] - 1) / 2)
                .otherwise(ls[i]["k"] * ls[j]["k"]).cast("bigint").alias("n")))))
    ).alias("p")).select("p.*").where(F.col("n") > 0)
    return pairs


def entity_cooccurrence(news_raw: DataFrame) -> DataFrame:
    return label_pairs(news_raw).groupBy("entity1", "entity2").agg(
        F.sum("n").cast("bigint").alias("count"))


def entity_network(news_raw: DataFrame, min_count: int = 3, top_nodes: int = 30) -> DataFrame:
    kept = entity_cooccurrence(news_raw).where(F.col("count") >= min_count)
    ends = kept.select(F.explode(F.array("entity1", "entity2")).alias("label"))
    degree = ends.groupBy("label").agg(F.count(F.lit(1)).alias("degree"))
    top = degree.orderBy(F.col("degree").desc(), F.col("label")).limit(top_nodes)
    d1 = top.select(F.col("label").alias("entity1"), F.col("degree").alias("degree1"))
    d2 = top.select(F.col("label").alias("entity2"), F.col("degree").alias("degree2"))
    return (kept.join(F.broadcast(d1), "entity1").join(F.broadcast(d2), "entity2")
            .select("entity1", "entity2", "count", "degree1", "degree2"))


def entity_occurrences(news_raw: DataFrame) -> DataFrame:
    m = mentions(news_raw).withColumn("text_length", F.coalesce(F.length("text"), F.lit(0)))
    g = m.groupBy("news_id", "source", F.col("e.Label").alias("label")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.min(F.array_min("e.OccurrenceOffsets")).alias("first_offset"),
        F.first("text_length").alias("text_length"))
    return g.select("news_id", "source", "label", "mentions", "first_offset",
                    F.col("text_length").cast("int").alias("text_length"),
                    F.when(F.col("text_length") > 0,
                           F.col("first_offset") / F.col("text_length")).alias("normalised_position"))


def title_abstract_common(news_raw: DataFrame, top_n: int = 20) -> DataFrame:
    all_counts = (mentions(news_raw).groupBy("source", F.col("e.Label").alias("label"))
                  .agg(F.count(F.lit(1)).alias("n")))
    totals = all_counts.groupBy("source").agg(F.sum("n").alias("total"))
    counts = all_counts.where(F.col("label").isNotNull())
    order = Window.partitionBy("source").orderBy(F.col("n").desc(), F.col("label"))
    top = counts.withColumn("r", F.row_number().over(order)).where(F.col("r") <= top_n) \
        .join(F.broadcast(totals), "source")
    t = top.where(F.col("source") == "title").select(
        "label", F.col("n").alias("title_count"), (F.col("n") / F.col("total")).alias("title_share"))
    a = top.where(F.col("source") == "abstract").select(
        "label", F.col("n").alias("abstract_count"),
        (F.col("n") / F.col("total")).alias("abstract_share"))
    return t.join(a, "label").select("label", "title_count", "abstract_count", "title_share",
                                     "abstract_share")


def political_entities(news_raw: DataFrame, keywords=POLITICAL_LABEL_KEYWORDS) -> DataFrame:
    low = F.lower(F.col("e.Label"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | low.contains(k)
    pol = mentions(news_raw).where(F.coalesce(hit, F.lit(False)) | (F.col("e.Type") == "G")) \
        .where(F.col("e.Label").isNotNull())
    by_type = pol.groupBy(F.col("e.Label").alias("label"), F.col("e.Type").alias("type")).agg(
        F.count(F.lit(1)).alias("n"))
    top_type = by_type.groupBy("label").agg(
        F.min_by("type", F.struct(-F.col("n"), F.col("type"))).alias("type"))
    per_label = pol.groupBy(F.col("e.Label").alias("label")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("news_id").alias("articles"))
    return per_label.join(top_type, "label").select("label", "type", "mentions", "articles")


def dataset_overview(news_raw: DataFrame, behaviors_raw: DataFrame) -> DataFrame:
    n = news_raw.agg(F.count_distinct("news_id").alias("articles"),
                     F.count_distinct("category").alias("categories"),
                     F.count_distinct("subcategory").alias("subcategories"))
    b = behaviors_raw.agg(F.count_distinct("impression_id").alias("behaviors"),
                          F.count_distinct("user_id").alias("users"))
    ents = (news_raw.select(F.explode(F.concat(parse_entities("title_entities"),
                                               parse_entities("abstract_entities"))).alias("e"))
            .agg(F.count_distinct("e.WikidataId").alias("entities")))
    return n.crossJoin(b).crossJoin(ents).select(
        "articles", "behaviors", "users", "categories", "subcategories", "entities")


def entities_wide(news_raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` entities of each article's title, and of its abstract, as columns.

    ``try_element_at`` gives nulls past the end of shorter arrays.
    """
    by_source = F.array(*[F.struct(F.lit(name).alias("source"), F.col(arr).alias("found"))
                          for name, arr in (("title", "te"), ("abstract", "ae"))])
    arts = entity_arrays(news_raw).select("news_id", F.inline(by_source))
    cols = [F.col("news_id"), F.col("source")]
    for i in range(1, n + 1):
        e = F.try_element_at("found", F.lit(i))
        cols += [e["Label"].alias(f"entity_{i}_label"), e["Type"].alias(f"entity_{i}_type"),
                 e["WikidataId"].alias(f"entity_{i}_id"), e["Confidence"].alias(f"entity_{i}_confidence")]
    return arts.select(*cols, F.size("found").alias("entity_count"))


def _field_getter(field: str):
    def get(e):
        return e[field]
    return get


def entities_compact(news_raw: DataFrame) -> DataFrame:
    """Comma-joined labels, types, ids and confidences of title and abstract entities."""
    arts = entity_arrays(news_raw)
    out = [F.col("news_id")]
    for src, arr in (("title", "te"), ("abstract", "ae")):
        for field, name in (("Label", "labels"), ("Type", "types"), ("WikidataId", "ids")):
            out.append(F.array_join(F.transform(arr, _field_getter(field)), ", ").alias(f"{src}_{name}"))
        out.append(F.array_join(F.transform(arr, lambda e: e["Confidence"].cast("string")), ", ")
                   .alias(f"{src}_confidences"))
    return arts.select(*out)


def entity_distribution(news_raw: DataFrame, top_n: int = 50) -> DataFrame:
    """Mentions per entity label with percentages (nulls excluded), the ``top_n`` largest."""
    counts = (mentions(news_raw).where(F.col("e.Label").isNotNull())
              .groupBy(F.col("e.Label").alias("label")).agg(F.count(F.lit(1)).alias("mentions")))
    total = counts.agg(F.sum("mentions").alias("total"))
    top = counts.orderBy(F.col("mentions").desc(), F.col("label")).limit(top_n)
    order = Window.orderBy(F.col("mentions").desc(), F.col("label"))
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(order).alias("rank"), "label", "mentions",
        F.round(100.0 * F.col("mentions") / F.col("total"), 2).alias("pct"))


def news_wikidata_ids(news_raw: DataFrame) -> DataFrame:
    """WikidataId lists per article: title, abstract and their ordered set union."""
    arts = entity_arrays(news_raw)
    t = F.transform("te", lambda e: e["WikidataId"])
    a = F.transform("ae", lambda e: e["WikidataId"])
    return arts.select("news_id", t.alias("title_ids"), a.alias("abstract_ids"),
                       F.array_union(t, a).alias("all_ids"))


def enrich_entities(entity_rows: DataFrame, knowledge: DataFrame, key: str = "wikidata_id") -> DataFrame:
    """Left join entity rows to a knowledge table (e.g. label, description, link per id).

    The knowledge table is broadcast only when a bounded count proves it small.
    """
    from newslens.operators.joins import lookup_join

    return lookup_join(entity_rows, knowledge, key, "left")


def latest_knowledge(knowledge: DataFrame) -> DataFrame:
    """The last answer about each entity: latest lookup, then greatest record id."""
    answer = F.struct(F.col("label").alias("official_name"), "description", "link")
    return (knowledge.groupBy("wikidata_id").agg(F.max_by(answer, F.struct("fetched_at", "record_id")).alias("answer"))
            .select("wikidata_id", "answer.*"))


def entity_enrichment(news_raw: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Every mention with a readable type and what the knowledge base says about its entity."""
    names = F.create_map(*(F.lit(x) for pair in ENTITY_TYPES.items() for x in pair))
    found = entities_long(news_raw).withColumn("type_description", F.try_element_at(names, F.col("type")))
    return enrich_entities(found, latest_knowledge(knowledge)).select(
        "news_id", "source", "position", "label", "type", "type_description", "wikidata_id", "official_name", "description", "link")
