"""Text measures as column expressions: counts, readability, rhetoric, heuristics,
political flags, cleaning and tokens.  All run inside the JVM with regular
expressions and higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions import lexicons as LX
from newslens.functions.parsing import whitespace_tokens


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated only once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def full_text(title="title", abstract="abstract", sep: str = " ") -> Column:
    """title + sep + abstract (null abstract -> '') without trimming."""
    return F.concat(F.coalesce(_c(title), F.lit("")), F.lit(sep), F.coalesce(_c(abstract), F.lit("")))


def count_matches(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))


def text_stats(text: Column) -> dict[str, Column]:
    """Unicode character-class counts, words, sentences and unique-word measures."""
    chars = F.length(text)
    words = whitespace_tokens(text)
    n_words = F.size(words)
    uniq = F.size(F.array_distinct(F.transform(words, lambda w: F.lower(w))))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    capitals = count_matches(text, r"\p{Lu}")
    digits = count_matches(text, r"\p{Nd}")
    specials = count_matches(text, r"(?U)[^\p{L}\p{N}\s]")
    return {
        "chars": chars, "words": n_words,
        "sentences": F.size(F.split(text, r"[.!?]+", -1)),
        "capitals": capitals, "digits": digits, "specials": specials,
        "capital_ratio": ratio(capitals, chars), "digit_ratio": ratio(digits, chars),
        "special_ratio": ratio(specials, chars), "avg_word_length": ratio(chars, n_words),
        "unique_words": uniq, "unique_ratio": ratio(uniq, n_words),
    }


def readability(text: Column) -> dict[str, Column]:
    """Flesch reading ease and Flesch-Kincaid grade from counted words, sentences, syllables.

    Words are runs of ASCII letters; syllables are runs of a, e, i, o, u, y (at least one
    per word); sentences are runs ending in . ! ? plus a final unterminated piece that
    contains a word (at least one).  Every count is a single linear regular-expression
    scan of the whole text: a vowel run always lies inside one word, so the syllables
    are the vowel runs plus one for each word without a vowel, and every sentence that
    ends in punctuation ends in exactly one run of . ! ?.
    """
    t = F.coalesce(text, F.lit(""))
    w = count_matches(t, r"[A-Za-z]+")
    vowelless = count_matches(t, r"(?<![A-Za-z])[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]+(?![A-Za-z])")
    y = count_matches(t, r"[aeiouyAEIOUY]+") + vowelless
    tail = F.regexp_replace(t, r"(?s)^.*[.!?]", "")
    s = F.greatest(count_matches(t, r"[.!?]+") + F.when(tail.rlike(r"[A-Za-z]"), 1).otherwise(0), F.lit(1))
    wps = w / s
    spw = F.try_divide(y.cast("double"), w.cast("double"))
    ease = F.when(w > 0, 206.835 - 1.015 * wps - 84.6 * spw)
    grade = F.when(w > 0, 0.39 * wps + 11.8 * spw - 15.59)
    return {"words": w, "sentences": s, "syllables": y, "ease": ease, "grade": grade}


def readability_indices(text: Column, hard_words: Column) -> dict[str, Column]:
    """Gunning fog, SMOG, Coleman-Liau, automated readability and Dale-Chall index; null without words.

    Words, sentences and syllables count as in :func:`readability`; ``hard_words`` is the number of
    words that aren't on a list of easy ones.
    """
    counts = readability(text)
    w, s = counts["words"].cast("double"), counts["sentences"].cast("double")
    letters = count_matches(text, r"[A-Za-z]")
    # Three runs of vowels from the start of a word on; possessive, so that no run counts twice.
    long_words = count_matches(text, r"(?i)(?<![a-z])(?:[b-df-hj-np-tv-xz]*+[aeiouy]++){3}")
    share = lambda n: F.try_divide(n.cast("double"), w)
    hard = 100 * share(hard_words)
    indices = {
        "gunning_fog": 0.4 * (w / s + 100 * share(long_words)),
        "smog": 1.043 * F.sqrt(30 * long_words / s) + 3.1291,
        "coleman_liau": 5.88 * share(letters) - 29.6 * share(counts["sentences"]) - 15.8,
        "ari": 4.71 * share(letters) + 0.5 * w / s - 21.43,
        "dale_chall": 0.1579 * hard + 0.0496 * w / s + F.when(hard > 5, 3.6365).otherwise(0.0),
    }
    return {name: F.when(w > 0, value) for name, value in indices.items()}


def reading_level(grade: Column) -> Column:
    return (F.when(grade.isNull(), "Unknown").when(grade <= 5, "Elementary")
            .when(grade <= 8, "Middle School").when(grade <= 12, "High School")
            .otherwise("College Level"))


def _lit_array(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def rhetoric_intensity(text: Column) -> Column:
    """min(1, (0.8 intensifiers + 1.2 emotional + extreme claims) / (0.3 tokens))."""
    def intensity(toks: Column) -> Column:
        n = F.size(toks)

        def hits(words):
            return F.size(F.filter(toks, lambda t: t.isin(*words)))

        # Weights scaled by 10 keep numerator and denominator integral, so that boundary
        # values such as 0.8 come out exactly.
        score = 8 * hits(LX.INTENSIFIERS) + 12 * hits(LX.EMOTIONAL_WORDS) + 10 * hits(LX.EXTREME_CLAIMS)
        return F.when(n > 0, F.least(F.lit(1.0), score.cast("double") / (3 * n))).otherwise(0.0)

    return once(whitespace_tokens(F.lower(text)), intensity)


def rhetoric_level(x: Column) -> Column:
    return (F.when(x < 0.2, "Low").when(x < 0.5, "Medium").when(x < 0.8, "High")
            .otherwise("Very High"))


def contains_any_count(text: Column, words) -> Column:
    """How many of ``words`` occur as substrings of ``text`` (each at most once)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    return F.size(F.filter(_lit_array(words), lambda w: F.contains(low, w)))


def political_text(text: Column, keywords=LX.POLITICAL_TEXT_KEYWORDS) -> Column:
    """True when the lower-cased text contains a keyword as a substring; null text false."""
    return F.coalesce(contains_any_count(text, keywords) > 0, F.lit(False)) & text.isNotNull()


def code_point_sum(text: Column, n: int = 100) -> Column:
    """Sum of the code points of the first ``n`` characters."""
    chars = F.split(F.substring(F.coalesce(text, F.lit("")), 1, n), "", -1)
    return F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0).cast("long"),
                       lambda acc, c: acc + F.ascii(c))


def char_count(text: Column, chars: str) -> Column:
    t = F.coalesce(text, F.lit(""))
    return F.length(t) - F.length(F.regexp_replace(t, "[" + chars + "]", ""))


def clean_for_words(text: Column) -> Column:
    """Lower case, keep only a-z and white space, collapse white space."""
    t = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z\s]", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def expand_contractions(text: Column) -> Column:
    t = F.coalesce(text, F.lit(""))
    t = F.regexp_replace(t, "[’‘]", "'")
    for k, v in LX.CONTRACTIONS.items():
        t = F.regexp_replace(t, "(?i)" + k.replace("'", "'"), v)
    return t


def light_stem(token: Column) -> Column:
    """Suffix-stripping stemmer (a small rule set in the spirit of Porter's step 1)."""
    t = token
    return (F.when(F.length(t) <= 3, t)
            .when(t.endswith("sses"), F.regexp_replace(t, "sses$", "ss"))
            .when(t.endswith("ies"), F.regexp_replace(t, "ies$", "i"))
            .when(t.endswith("ss"), t)
            .when(t.endswith("s"), F.regexp_replace(t, "s$", ""))
            .when(t.endswith("eed"), F.regexp_replace(t, "eed$", "ee"))
            .when(t.rlike("[aeiouy].*ed$"), F.regexp_replace(t, "ed$", ""))
            .when(t.rlike("[aeiouy].*ing$"), F.regexp_replace(t, "ing$", ""))
            .when(t.endswith("ational"), F.regexp_replace(t, "ational$", "ate"))
            .when(t.endswith("ization"), F.regexp_replace(t, "ization$", "ize"))
            .when(t.endswith("fulness"), F.regexp_replace(t, "fulness$", "ful"))
            .otherwise(t))


def lemma(token: Column) -> Column:
    """Lemma by an exception table, then regular plural rules."""
    exc = F.create_map(*[F.lit(x) for kv in LX.LEMMA_EXCEPTIONS.items() for x in kv])
    rule = (F.when(F.length(token) <= 3, token)
            .when(token.endswith("ies"), F.regexp_replace(token, "ies$", "y"))
            .when(token.rlike("(ss|us|is)$"), token)
            .when(token.rlike("(ches|shes|xes|sses)$"), F.regexp_replace(token, "es$", ""))
            .when(token.endswith("s"), F.regexp_replace(token, "s$", ""))
            .otherwise(token))
    return F.coalesce(F.try_element_at(exc, token), rule)
