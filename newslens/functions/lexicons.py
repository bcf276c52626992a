"""Word lists and small lexicons used by the text operators.

The political, rhetoric and content-metric lists are fixed by the metric definitions
and must stay as they are.  The contraction map, lemma exceptions and the valence /
polarity lexicon are this library's own small tables (the full-size lexicons of
NLP toolkits are not bundled); results are defined by these tables.
"""

from __future__ import annotations

# Keywords that mark a title or abstract as political (substring match, lower case).
POLITICAL_TEXT_KEYWORDS = (
    "president", "congress", "senate", "election", "vote", "democrat", "republican",
    "politics", "policy", "government", "biden", "trump", "obama", "white house",
    "parliament", "prime minister", "supreme court", "brexit", "eu", "nato", "party",
    "campaign", "candidate", "ballot", "poll", "debate", "legislation", "law", "court",
    "judge", "justice", "ruling", "constitution", "amendment",
)
# Categories and subcategories that are political by themselves (lower case).
POLITICAL_CATEGORIES = ("news", "politics")
POLITICAL_SUBCATEGORIES = ("politics", "worldpolitics", "uspolitics", "elections", "government")

# Rhetoric intensity: intensifiers, emotional words and extreme claims (whole tokens).
INTENSIFIERS = (
    "very", "extremely", "incredibly", "absolutely", "completely", "totally", "utterly",
    "entirely", "definitely", "certainly", "undoubtedly", "unquestionably", "enormously",
    "tremendously", "exceedingly", "immensely", "thoroughly", "decidedly", "positively",
    "strongly", "highly", "amazingly", "astonishingly", "extraordinarily",
)
EMOTIONAL_WORDS = (
    "outrage", "scandal", "shocking", "devastating", "horrible", "terrible", "disastrous",
    "catastrophic", "crisis", "emergency", "alarming", "tragedy", "nightmare", "horrific",
    "frightening", "terrifying", "threatening", "dangerous", "violence", "attack",
    "destruction", "controversy", "conflict", "fight", "battle",
)
EXTREME_CLAIMS = (
    "never", "always", "every", "all", "none", "best", "worst", "only", "greatest",
    "perfect", "impossible", "must", "essential", "vital", "critical", "crucial",
    "unprecedented", "historic", "revolutionary", "groundbreaking", "radical", "dramatic",
)

# Content-metric word-list sentiment (substring match, each word counted once).
METRIC_POSITIVE_WORDS = ("good", "great", "excellent", "amazing", "wonderful", "happy", "joy",
                         "success", "beautiful", "love")
METRIC_NEGATIVE_WORDS = ("bad", "terrible", "awful", "horrible", "poor", "sad", "hate",
                         "failure", "ugly", "angry")

# Longer word lists of the metric-model features (substring match).
FEATURE_POSITIVE_WORDS = METRIC_POSITIVE_WORDS + ("positive", "achieve", "benefit", "win",
                                                  "victory", "celebrate")
FEATURE_NEGATIVE_WORDS = METRIC_NEGATIVE_WORDS + ("negative", "loss", "damage", "threat",
                                                  "crisis", "problem")
FEATURE_POLITICAL_TERMS = ("president", "government", "congress", "law", "policy", "election",
                           "vote", "democrat", "republican", "senator", "representative")
FEATURE_RHETORIC_MARKERS = ("!", "?", "...", "very", "extremely", "incredibly", "absolutely",
                            "utterly")

# Contractions expanded by text cleaning (lower-case keys; matched case-insensitively).
CONTRACTIONS = {
    "won't": "will not", "can't": "cannot", "shan't": "shall not", "ain't": "is not",
    "let's": "let us", "i'm": "i am", "n't": " not", "'re": " are", "'ve": " have",
    "'ll": " will", "'d": " would",
}

# Irregular forms mapped to their lemma; regular plurals are handled by suffix rules.
LEMMA_EXCEPTIONS = {
    "men": "man", "women": "woman", "children": "child", "people": "person", "mice": "mouse",
    "feet": "foot", "teeth": "tooth", "geese": "goose", "was": "be", "were": "be", "is": "be",
    "are": "be", "been": "be", "has": "have", "had": "have", "did": "do", "does": "do",
    "went": "go", "gone": "go", "said": "say", "made": "make", "took": "take", "came": "come",
    "saw": "see", "got": "get", "gave": "give", "found": "find", "thought": "think",
    "told": "tell", "became": "become", "left": "leave", "felt": "feel", "brought": "bring",
    "began": "begin", "kept": "keep", "held": "hold", "wrote": "write", "stood": "stand",
    "heard": "hear", "met": "meet", "ran": "run", "paid": "pay", "sat": "sit", "spoke": "speak",
    "lost": "lose", "won": "win", "led": "lead", "sold": "sell", "built": "build",
}

# Sentiment lexicon of this library: word -> (valence -4..4, polarity -1..1, subjectivity 0..1).
SENTIMENT_LEXICON = {
    "good": (1.9, 0.7, 0.6), "great": (3.1, 0.8, 0.75), "excellent": (3.2, 1.0, 1.0),
    "amazing": (2.8, 0.6, 0.9), "wonderful": (2.7, 1.0, 1.0), "happy": (2.7, 0.8, 1.0),
    "joy": (2.8, 0.8, 0.9), "success": (2.7, 0.6, 0.6), "successful": (2.8, 0.75, 0.95),
    "beautiful": (2.9, 0.85, 1.0), "love": (3.2, 0.5, 0.6), "win": (2.8, 0.8, 0.4),
    "wins": (2.7, 0.8, 0.4), "victory": (2.8, 0.7, 0.5), "celebrate": (2.7, 0.6, 0.5),
    "benefit": (2.0, 0.4, 0.3), "best": (3.2, 1.0, 0.3), "better": (1.9, 0.5, 0.5),
    "hope": (1.9, 0.4, 0.5), "safe": (1.9, 0.5, 0.5), "strong": (2.3, 0.43, 0.73),
    "support": (1.7, 0.3, 0.3), "improve": (1.9, 0.4, 0.4), "gain": (2.0, 0.4, 0.3),
    "praise": (2.6, 0.6, 0.6), "fun": (2.3, 0.3, 0.2), "nice": (1.8, 0.6, 1.0),
    "positive": (2.6, 0.23, 0.55), "record": (0.8, 0.1, 0.2), "rescue": (1.5, 0.3, 0.3),
    "bad": (-2.5, -0.7, 0.67), "terrible": (-2.1, -1.0, 1.0), "awful": (-2.0, -1.0, 1.0),
    "horrible": (-2.5, -1.0, 1.0), "poor": (-2.1, -0.4, 0.6), "sad": (-2.1, -0.5, 1.0),
    "hate": (-2.7, -0.8, 0.9), "failure": (-2.3, -0.3, 0.3), "fail": (-2.5, -0.5, 0.3),
    "ugly": (-2.3, -0.7, 1.0), "angry": (-2.3, -0.5, 1.0), "crisis": (-3.1, -0.4, 0.6),
    "attack": (-2.1, -0.3, 0.3), "killed": (-3.5, -0.2, 0.2), "kill": (-3.7, -0.2, 0.2),
    "death": (-2.9, -0.3, 0.3), "dead": (-3.3, -0.2, 0.4), "war": (-2.9, -0.4, 0.4),
    "loss": (-1.3, -0.3, 0.3), "damage": (-2.2, -0.4, 0.4), "threat": (-2.4, -0.4, 0.4),
    "problem": (-1.7, -0.3, 0.3), "scandal": (-1.9, -0.6, 0.7), "shocking": (-1.7, -1.0, 1.0),
    "tragedy": (-3.4, -0.5, 0.7), "worst": (-3.1, -1.0, 1.0), "worse": (-2.1, -0.4, 0.6),
    "fear": (-2.2, -0.4, 0.6), "danger": (-2.4, -0.4, 0.5), "dangerous": (-2.1, -0.6, 0.9),
    "violence": (-3.1, -0.5, 0.5), "disaster": (-3.1, -0.6, 0.7), "angrily": (-2.0, -0.5, 0.9),
    "negative": (-2.7, -0.3, 0.4), "wrong": (-2.1, -0.5, 0.9), "crash": (-1.7, -0.3, 0.3),
    "outrage": (-2.3, -0.6, 0.8), "conflict": (-1.3, -0.3, 0.4), "fight": (-1.6, -0.3, 0.4),
}

# Words that flip the valence of the following lexicon word, and boosters that scale it.
NEGATIONS = ("not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "cannot",
             "without", "isnt", "wasnt", "dont", "doesnt", "didnt")
BOOSTERS = ("very", "extremely", "incredibly", "absolutely", "completely", "totally",
            "really", "so", "highly", "hugely", "deeply", "most", "more")
NEGATION_FACTOR = -0.7
BOOSTER_FACTOR = 1.3
COMPOUND_ALPHA = 15.0
