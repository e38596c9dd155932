"""Training-free polarity from a sentiment lexicon, per row and inside the JVM.

Each token takes its lexicon valence (looked up lower-cased, then with edge
punctuation stripped so ``good!`` matches ``good`` while ``:)`` matches
itself), adjusted in the spirit of rule-based sentiment analysers (Hutto and
Gilbert, 2014):

* an all-capitals word in mixed-case text is emphasised by ``CAPS_BOOST``;
* degree words among the three preceding tokens raise or lower the magnitude
  by ``DEGREE_STEP``, fading with distance;
* a negation among the three preceding tokens flips and damps the valence
  (``NEGATION_SCALE``);
* before the first ``but`` valences are halved, after it they weigh 1.5 times.

The positive mass is the sum of (v + 1) over positive tokens, the negative mass
the sum of (|v| + 1) over negative ones; a document is 1.0 when the positive
mass is larger, else 0.0 (ties and documents without lexicon words give 0.0).

The lexicon is a small reference table brought in behind a size check and used
as a map literal, so scoring needs no join and no shuffle of tokens.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import NEGATION_CUES, strip_html, text_or_empty, tokenize_whitespace
from reviewlens.operators.bounded import collect_bounded, term_map

CAPS_BOOST = 0.733
DEGREE_STEP = 0.293
NEGATION_SCALE = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
# Weight of a modifier one, two and three tokens back.
DISTANCE_FADE = (1.0, 0.95, 0.9)

# Degree words: intensifiers raise the magnitude of the next sentiment word,
# softeners lower it.
INTENSIFIERS = (
    "absolutely", "completely", "deeply", "especially", "extremely", "highly",
    "incredibly", "particularly", "pretty", "quite", "rather", "really",
    "remarkably", "so", "thoroughly", "totally", "truly", "utterly", "very",
)
SOFTENERS = (
    "barely", "hardly", "kinda", "marginally", "partly", "scarcely",
    "slightly", "somewhat", "sorta",
)


def _json_map(d: dict) -> Column:
    return F.from_json(F.lit(json.dumps(d)), "map<string,double>")


#: How much each of the words above strengthens or weakens the words after it, and which words turn their meaning.
DEFAULT_MODIFIERS = ({**{w: DEGREE_STEP for w in INTENSIFIERS}, **{w: -DEGREE_STEP for w in SOFTENERS}}, NEGATION_CUES)


def modifiers_from_table(modifier_terms: DataFrame) -> tuple[dict[str, float], tuple[str, ...]]:
    """Degree words and negations from a table of ``term``, ``degree`` and ``negates`` (size-checked)."""
    rows = collect_bounded(modifier_terms.select(F.lower("term"), "degree", "negates").where("term IS NOT NULL"))
    return {r[0]: float(r[1]) for r in rows if r[1]}, tuple(sorted(r[0] for r in rows if r[2]))


def with_polarity(df: DataFrame, text: Column, lexicon: dict[str, float], output_col: str = "polarized",
                  modifiers: tuple[dict[str, float], tuple[str, ...]] = DEFAULT_MODIFIERS) -> DataFrame:
    """Append ``output_col``: 1.0 when the text's positive lexicon mass exceeds its negative mass.

    Document-level facts (tokens, lower-cased tokens, mixed case, position of
    ``but``) are computed once per row in a first projection and only read by
    the per-token step, so scoring stays linear in the document length.
    """
    lex = _json_map({k.lower(): float(v) for k, v in lexicon.items()})
    terms = sorted({k.lower() for k in lexicon})
    degree = _json_map(modifiers[0])
    negations = F.array(*[F.lit(w) for w in modifiers[1]]).cast("array<string>")

    tokens = tokenize_whitespace(text_or_empty(text))
    staged = df.withColumn("__lp_tokens", tokens)
    staged = staged.withColumn("__lp_lower", F.transform(F.col("__lp_tokens"), lambda t: F.lower(t)))
    staged = staged.withColumn(
        "__lp_mixed",
        F.exists(F.col("__lp_tokens"), lambda t: F.lower(t) == t)
        & F.exists(F.col("__lp_tokens"), lambda t: (F.upper(t) == t) & (F.lower(t) != t)),
    ).withColumn("__lp_but", F.array_position(F.col("__lp_lower"), "but"))
    toks, lowered, mixed_case, but_at = (F.col(c) for c in ("__lp_tokens", "__lp_lower", "__lp_mixed", "__lp_but"))

    def lookup(low: Column) -> Column:
        stripped = F.regexp_replace(low, r"^\p{Punct}+|\p{Punct}+$", "")
        # Membership is a hash lookup; only the few words that are terms search the map.
        return (F.when(low.isin(terms), F.try_element_at(lex, low))
                .when(stripped.isin(terms), F.try_element_at(lex, stripped)).otherwise(0.0))

    def previous(i: Column, back: int) -> Column:
        pos = i + 1 - back
        return F.when(pos >= 1, F.element_at(lowered, F.greatest(pos, F.lit(1))))

    def valence(t: Column, i: Column) -> Column:
        low = F.element_at(lowered, i + 1)
        v = lookup(low)
        sign = F.signum(v)
        caps = F.when(mixed_case & (F.upper(t) == t) & (F.lower(t) != t), sign * CAPS_BOOST).otherwise(0.0)
        boost = F.lit(0.0)
        negated = F.lit(False)
        for back, fade in enumerate(DISTANCE_FADE, start=1):
            prev = previous(i, back)
            boost = boost + F.coalesce(F.try_element_at(degree, prev), F.lit(0.0)) * fade * sign
            negated = negated | F.coalesce(F.array_contains(negations, prev) | prev.contains("n't"), F.lit(False))
        adjusted = v + caps + boost
        adjusted = F.when(negated, adjusted * NEGATION_SCALE).otherwise(adjusted)
        but_factor = (
            F.when(but_at == 0, 1.0).when(i + 1 < but_at, BUT_BEFORE).when(i + 1 > but_at, BUT_AFTER).otherwise(1.0)
        )
        return F.when(v == 0.0, F.lit(0.0)).otherwise(adjusted * but_factor)

    staged = staged.withColumn("__lp_scores", F.transform(toks, valence))
    scores = F.col("__lp_scores")
    pos = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + F.when(v > 0, v + 1.0).otherwise(0.0))
    neg = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + F.when(v < 0, -v + 1.0).otherwise(0.0))
    out = staged.withColumn(output_col, F.when(pos > neg, F.lit(1.0)).otherwise(F.lit(0.0)))
    return out.drop("__lp_tokens", "__lp_lower", "__lp_mixed", "__lp_but", "__lp_scores")


def lexicon_from_table(lexicon_terms: DataFrame) -> dict[str, float]:
    """``term -> valence`` from a lexicon table (size-checked)."""
    return term_map(lexicon_terms, "term", "valence")


def lexicon_polarity(reviews: DataFrame, lexicon: dict[str, float], text_col: str = "review",
                     output_col: str = "polarized", clean_markup: bool = True, modifiers=DEFAULT_MODIFIERS) -> DataFrame:
    """Append the polarity label to every row (null text scores 0.0 and is kept)."""
    text = strip_html(F.col(text_col)) if clean_markup else F.col(text_col)
    return with_polarity(reviews, text, lexicon, output_col, modifiers)
