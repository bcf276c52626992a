"""Lexicon sentiment as column expressions.

Two methods over the library's own lexicon (``lexicons.SENTIMENT_LEXICON``):

* valence: per-token valence with negation flips and boosters from the previous
  token, summed and normalised to a compound score s / sqrt(s^2 + alpha) in (-1, 1),
  plus positive, negative and neutral shares; label Positive / Negative / Neutral at
  +-0.05, Unknown for empty text.
* polarity: mean polarity and subjectivity of the matched words (negation flips the
  polarity); objectivity = 1 - subjectivity; label at +-0.1, Unknown for empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions import lexicons as LX
from newslens.functions.text import once


def _entry(word: Column) -> Column:
    """Valence, polarity and subjectivity of a lexicon word."""
    return F.element_at(F.create_map(*[x for w, values in LX.SENTIMENT_LEXICON.items()
                                       for x in (F.lit(w), F.array(*[F.lit(float(v)) for v in values]))]), word)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "['’]", ""),
                                F.lit("[a-z]+"), 0)


def _is_empty(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def _hits(words: Column) -> Column:
    """(entry, previous word) of each lexicon word among ``words``, in their order."""
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*LX.SENTIMENT_LEXICON), i)), lambda i: i.isNotNull())
    return F.transform(places, lambda i: F.struct(_entry(words[i]).alias("entry"), F.when(i > 0, words[i - 1]).alias("before")))


def _scaled(hit: Column, index: int, neg_factor: float, boost: bool) -> Column:
    """A lexicon value scaled by the previous word (negation, booster)."""
    value, before = hit["entry"][index], F.coalesce(hit["before"], F.lit(""))
    value = F.when(before.isin(*LX.NEGATIONS), value * neg_factor).otherwise(value)
    return F.when(before.isin(*LX.BOOSTERS), value * LX.BOOSTER_FACTOR).otherwise(value) if boost else value


def _sum(values: Column, term=lambda v: v) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + term(v))


def valence_scores(text: Column) -> dict[str, Column]:
    counted = once(_words(text), lambda words: F.struct(
        F.size(words).alias("n"),
        F.transform(_hits(words), lambda h: _scaled(h, 0, LX.NEGATION_FACTOR, True)).alias("values")))
    sums = once(counted, lambda c: F.struct(
        _sum(c["values"]).alias("total"), _sum(c["values"], lambda v: F.greatest(v, F.lit(0.0))).alias("pos"),
        _sum(c["values"], lambda v: F.greatest(-v, F.lit(0.0))).alias("neg"),
        (c["n"] - F.size(F.filter(c["values"], lambda v: v != 0))).cast("double").alias("neutral")))

    def scores(s: Column) -> Column:
        mass = s["pos"] + s["neg"] + s["neutral"]
        share = lambda x: F.coalesce(F.try_divide(x, mass), F.lit(0.0))
        compound = s["total"] / F.sqrt(s["total"] * s["total"] + F.lit(LX.COMPOUND_ALPHA))
        label = (F.when(_is_empty(text), "Unknown").when(compound >= 0.05, "Positive")
                 .when(compound <= -0.05, "Negative").otherwise("Neutral"))
        return F.struct(share(s["neg"]).alias("neg"), share(s["neutral"]).alias("neu"), share(s["pos"]).alias("pos"),
                        compound.alias("compound"), label.alias("label"))

    result = once(sums, scores)
    return {name: result[name] for name in ("neg", "neu", "pos", "compound", "label")}


def polarity_scores(text: Column) -> dict[str, Column]:
    def scores(hits: Column) -> Column:
        mean = lambda term: F.coalesce(F.try_divide(_sum(hits, term), F.size(hits).cast("double")), F.lit(0.0))
        return F.struct(mean(lambda h: _scaled(h, 1, -0.5, False)).alias("polarity"),
                        mean(lambda h: h["entry"][2]).alias("subjectivity"))

    means = once(once(_words(text), _hits), scores)
    polarity, subjectivity = means["polarity"], means["subjectivity"]
    label = (F.when(_is_empty(text), "Unknown").when(polarity > 0.1, "Positive")
             .when(polarity < -0.1, "Negative").otherwise("Neutral"))
    return {"polarity": polarity, "subjectivity": subjectivity,
            "objectivity": 1.0 - subjectivity, "label": label}


def combine_labels(title_label: Column, abstract_label: Column) -> Column:
    """Article label: Unknown yields, equal keeps, Neutral yields, opposite gives Mixed."""
    t, a = title_label, abstract_label
    return (F.when(t == "Unknown", a).when(a == "Unknown", t).when(t == a, t)
            .when(t == "Neutral", a).when(a == "Neutral", t).otherwise("Mixed"))
