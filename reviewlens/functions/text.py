"""Text operators as native Spark Column expressions.

Everything here stays inside the JVM: regular expressions, array functions and
higher-order functions. Each function is linear in the length of a document, so
a 20,000-word review costs no more per word than a short one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.entities import decode_references

# Java's \s without the Unicode flag: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

# Markup, matched left to right in one pass: a comment (an unclosed one runs to
# the end), a declaration or processing instruction, or a tag that starts with
# '<' and a letter or '/' and ends at the first '>' outside a quoted value.
MARKUP_PATTERN = (
    r"(?s)<!--.*?(?:-->|\z)"
    r"|<[!?][^>]*+>"
    r"|<[A-Za-z/](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>"
)

# Negation cues matched as whole tokens, case-sensitively; any token that
# contains "n't" is a cue as well.
NEGATION_CUES = (
    "never", "no", "nothing", "nowhere", "noone", "none", "not",
    "havent", "hasnt", "hadnt", "cant", "couldnt", "shouldnt", "wont",
    "wouldnt", "dont", "doesnt", "didnt", "isnt", "arent", "aint",
)
# Tokens that end a negation scope.
CLAUSE_END_MARKS = (".", ":", ";", "!", "?")
NEGATION_SUFFIX = "_NEG"


def text_or_empty(col: Column) -> Column:
    """Null text counts as empty text."""
    return F.coalesce(col, F.lit(""))


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a lambda variable.

    Expressions that read their input several times would otherwise repeat the
    whole input expression (a regular expression over a long review, say) for
    every read.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def strip_html(col: Column) -> Column:
    """Remove comments, declarations and tags, then decode character references once.

    Text between removed pieces is joined with nothing added (``a<br />b`` gives
    ``ab``); script and style bodies stay as text; a ``<`` that starts no tag stays.
    """
    stripped = F.regexp_replace(text_or_empty(col), MARKUP_PATTERN, "")
    return decode_references(stripped)


def tokenize_basic(col: Column) -> Column:
    """Lower-case and cut at every single ASCII white-space character.

    Leading and inner empty strings stay, trailing ones go; empty text gives
    ``[""]`` and all-space text gives ``[]``.
    """
    def cut(low: Column) -> Column:
        # One binding level only: a nested binding inside a Python UDF's input
        # keeps Spark from extracting the UDF.
        trimmed = F.regexp_replace(low, ASCII_SPACE + "+\\z", "")
        return (
            F.when(low == "", F.array(F.lit("")))
            .when(trimmed == "", _empty_string_array())
            .otherwise(F.split(trimmed, ASCII_SPACE, -1))
        )

    return let(F.lower(text_or_empty(col)), cut)


def tokenize_whitespace(col: Column) -> Column:
    """Maximal runs of characters that are not Unicode white space, case kept."""
    return F.regexp_extract_all(text_or_empty(col), F.lit("(?U)\\S++"), 0)


# Social-media tokens: the first alternative that matches wins.
SOCIAL_TOKEN_PATTERN = "|".join([
    # URLs, without closing punctuation
    r"(?:https?://|www\.)[^\s<>\"]*[^\s<>\".,;:!?')\]}]",
    # phone numbers such as (555) 123-4567 or +1 555 123 4567
    r"(?:\+?\d{1,3}[ .\-]?)?\(?\d{3}\)?[ .\-]?\d{3}[ .\-]\d{4}",
    # emoticons, eyes first or mouth first, with no letter or digit after them, and hearts
    r"[<>]?[:;=8][\-o*']?[)\](\[dDpP/\\:}{@|](?![\p{L}\p{N}])",
    r"[)\](\[dDpP/\\:}{@|][\-o*']?[:;=8][<>]?(?![\p{L}\p{N}])",
    r"<3",
    # HTML tags left in the text
    r"<[^>\s]++>",
    # ASCII arrows
    r"-+>|<-+",
    # handles and hashtags
    r"@\w++",
    r"#\w++",
    # words with inner apostrophes or dashes (isn't, well-known)
    r"[\p{L}\p{N}_]+(?:['’\-][\p{L}\p{N}_]+)++",
    # numbers, signed, with separators
    r"[+\-]?\d+(?:[,/.:\-]\d+)*+",
    # plain words
    r"[\p{L}\p{N}_]++",
    # ellipses
    r"\.(?:\s*+\.)++",
    # anything else that is not white space
    r"\S",
])


def tokenize_social(col: Column) -> Column:
    """Social-media tokens: keeps case, URLs, emoticons, handles, hashtags, contractions."""
    return F.regexp_extract_all(
        decode_references(text_or_empty(col)), F.lit("(?U)" + SOCIAL_TOKEN_PATTERN), 0
    )


def tokenize_pattern(col: Column, pattern: str) -> Column:
    """The matches of a regular expression that describes a token, from left to right; empty matches are left out."""
    return F.filter(F.regexp_extract_all(text_or_empty(col), F.lit(pattern), 0), lambda t: t != "")


# Treebank-style padding rules, applied in order; the padded text is then cut at
# white space. Contractions follow the Penn Treebank conventions (don't -> do n't).
_TREEBANK_RULES = [
    # opening double quotes
    (r"^\"", "`` "),
    (r"(``)", " $1 "),
    (r"([ (\[{<])\"", "$1 `` "),
    # punctuation
    (r"([:,])([^\d])", " $1 $2"),
    (r"([:,])$", " $1 "),
    (r"\.\.\.", " ... "),
    (r"[;@#$%&]", " $0 "),
    # a period before a sentence break or at the end of the text
    (r"([^.\s])\.(?=[\]\)}>\"']*\s+[\p{Lu}\"'(\[]|[\]\)}>\"']*\s*$)", "$1 ."),
    (r"[?!]", " $0 "),
    (r"([^'])' ", "$1 ' "),
    # brackets and dashes
    (r"[\]\[(){}<>]", " $0 "),
    (r"--", " -- "),
    # closing quotes and clitics
    (r"\"", " '' "),
    (r"(\S)('')", "$1 $2 "),
    (r"([^' ])('[sS]|'[mM]|'[dD]|') ", "$1 $2 "),
    (r"([^' ])('ll|'LL|'re|'RE|'ve|'VE|n't|N'T) ", "$1 $2 "),
    # split forms written as one word
    (r"(?i)\b(can)(not)\b", " $1 $2 "),
    (r"(?i)\b(d)('ye)\b", " $1 $2 "),
    (r"(?i)\b(gim)(me)\b", " $1 $2 "),
    (r"(?i)\b(gon)(na)\b", " $1 $2 "),
    (r"(?i)\b(got)(ta)\b", " $1 $2 "),
    (r"(?i)\b(lem)(me)\b", " $1 $2 "),
    (r"(?i)\b(mor)('n)\b", " $1 $2 "),
    (r"(?i)\b(wan)(na)\s", " $1 $2 "),
    (r"(?i) ('t)(is)\b", " $1 $2 "),
    (r"(?i) ('t)(was)\b", " $1 $2 "),
]


def tokenize_words(col: Column) -> Column:
    """Treebank-style word tokens: punctuation and contractions become their own tokens."""
    text = F.concat(F.lit(" "), text_or_empty(col), F.lit(" "))
    for pattern, replacement in _TREEBANK_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return tokenize_whitespace(text)


def mark_negation(tokens: Column) -> Column:
    """Append ``_NEG`` to tokens inside a negation scope.

    Scanning left to right, a cue opens a scope (and stays bare); a closing mark
    ends it (and stays bare); every other token inside a scope, a second cue
    included, is marked. The scan is done without a per-token loop: each token is
    coded as cue / closing mark / other, the code string is cut into clauses at
    closing marks, and within a clause everything after the first cue is marked.
    """
    def mark(tokens: Column) -> Column:
        codes = F.array_join(
            F.transform(
                tokens,
                lambda t: F.when(t.isin(*CLAUSE_END_MARKS), F.lit("c"))
                .when(t.contains("n't") | t.isin(*NEGATION_CUES), F.lit("q"))
                .otherwise(F.lit("o")),
            ),
            "",
        )

        def clause_flags(clause: Column) -> Column:
            first_cue = F.instr(clause, "q")
            return F.when(
                first_cue > 0,
                F.concat(F.repeat(F.lit("o"), first_cue), F.repeat(F.lit("M"), F.length(clause) - first_cue)),
            ).otherwise(F.repeat(F.lit("o"), F.length(clause)))

        flags = F.split(F.array_join(F.transform(F.split(codes, "c", -1), clause_flags), "o"), "")
        # Zip first so the lambda reads each row's arrays instead of re-deriving them per token.
        marked = F.transform(
            F.arrays_zip(tokens.alias("t"), flags.alias("f")),
            lambda z: F.when(z.getField("f") == "M", F.concat(z.getField("t"), F.lit(NEGATION_SUFFIX))).otherwise(
                z.getField("t")
            ),
        )
        return F.when(F.size(tokens) > 0, marked).otherwise(tokens)

    return let(tokens, mark)


def remove_stopwords(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens whose lower-cased form is a listed word; order and repeats kept."""
    listed = sorted({w.lower() for w in words if w is not None})
    return F.filter(tokens, lambda t: F.coalesce(~F.lower(t).isin(listed), F.lit(True))) if listed else tokens


def ngrams(tokens: Column, n: int) -> Column:
    """Space-joined runs of exactly ``n`` consecutive tokens; fewer than ``n`` tokens give [].

    The n shifted views of the token array are zipped once per row, so the cost
    is linear in the number of tokens.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        return tokens
    def runs(toks: Column) -> Column:
        k = F.size(toks)
        width = F.greatest(k - n + 1, F.lit(1))
        shifted = [F.slice(toks, j + 1, width).alias(f"s{j}") for j in range(n)]
        windows = F.transform(
            F.arrays_zip(*shifted),
            lambda z: F.concat_ws(" ", *[z.getField(f"s{j}") for j in range(n)]),
        )
        return F.when(k >= n, windows).otherwise(_empty_string_array())

    return let(tokens, runs)


def with_term_runs(df, tokens_col: str, terms_col: str, counts_col: str, keep_sorted: bool = False):
    """Add ``terms`` (distinct tokens, ascending) and ``counts`` columns to ``df``."""
    tmp = "__sorted_tokens"
    out = df.withColumn(tmp, F.array_sort(F.filter(F.col(tokens_col), lambda t: t.isNotNull())))
    # Materialise the run starts once; both outputs read them.
    starts_tmp = "__run_starts"
    s = F.col(tmp)
    k = F.size(s)
    out = out.withColumn(
        starts_tmp,
        F.when(k == 0, F.array().cast("array<int>")).otherwise(
            F.filter(
                F.sequence(F.lit(1), k),
                lambda i: (i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1)))),
            )
        ),
    )
    starts = F.col(starts_tmp)
    m = F.size(starts)
    out = out.withColumn(terms_col, F.transform(starts, lambda i: F.element_at(s, i)))
    out = out.withColumn(
        counts_col,
        F.when(m == 0, F.array().cast("array<int>")).otherwise(
            F.transform(
                F.sequence(F.lit(1), m),
                lambda j: F.when(j < m, F.element_at(starts, F.least(j + 1, m))).otherwise(k + 1)
                - F.element_at(starts, j),
            )
        ),
    )
    drop = [starts_tmp] if keep_sorted else [starts_tmp, tmp]
    return out.drop(*drop)
