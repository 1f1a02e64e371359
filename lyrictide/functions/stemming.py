"""The Porter2 English stemmer (M. F. Porter, 2001) as a single Spark expression.

Each step of the algorithm is a table of suffix rules, and only the rule with the longest matching
suffix is tried. Each table compiles to one regular expression, and a pre-check on a token's last
two letters skips the steps that cannot change it.
"""

from collections.abc import Callable
from functools import cache, partial, reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SuffixRule(NamedTuple):
    """Rule that replaces ``suffix`` if the entire preceding text matches the pattern ``after``."""

    suffix: str
    replacement: str
    after: str = ".*"


def _build_rules(prefix_pattern: str, replacements: dict[str, str]) -> list[SuffixRule]:
    return [
        SuffixRule(suffix, replacement, prefix_pattern)
        for suffixes, replacement in replacements.items()
        for suffix in suffixes.split()
    ]


# Letter classes and regions of the published algorithm. "Y" marks a y that acts as a consonant.
VOWEL = "[aeiouy]"
NON_VOWEL = "[^aeiouy]"
BEFORE_R1 = f"(?>gener|commun|arsen|{NON_VOWEL}*+{VOWEL}++{NON_VOWEL})"
IN_R1 = f"{BEFORE_R1}.*"
IN_R2 = f"{BEFORE_R1}{NON_VOWEL}*+{VOWEL}++{NON_VOWEL}.*"
HAS_VOWEL = f"{NON_VOWEL}*+{VOWEL}.*"
SHORT_SYLLABLE = f"{NON_VOWEL}{VOWEL}[^aeiouywxY]|^{VOWEL}{NON_VOWEL}"

# Porter2 exception lists.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
NOT_VERB_FORMS = "inning outing canning herring earring proceed exceed succeed".split()

# Porter2 suffix tables for steps 0 to 5.
POSSESSIVES = _build_rules(".*", {"' 's 's'": ""})
PLURALS = [
    *_build_rules(".*", {"sses": "ss", "us": "us", "ss": "ss", "ied ies": "i"}),
    SuffixRule("s", "", f"{HAS_VOWEL}."),
]
VERB_ENDINGS = _build_rules(IN_R1, {"eed eedly": "ee"}) + _build_rules(
    HAS_VOWEL, {"ed edly ing ingly": ""}
)
FINAL_Y = [SuffixRule("y", "i", f".+{NON_VOWEL}")]
DOUBLE_SUFFIXES = [
    *_build_rules(
        IN_R1,
        {
            "tional": "tion",
            "enci": "ence",
            "anci": "ance",
            "abli": "able",
            "entli": "ent",
            "izer ization": "ize",
            "ational ation ator": "ate",
            "alism aliti alli": "al",
            "fulness fulli": "ful",
            "ousli ousness": "ous",
            "iveness iviti": "ive",
            "biliti bli": "ble",
            "lessli": "less",
        },
    ),
    SuffixRule("ogi", "og", f"{IN_R1}(?<=l)"),
    SuffixRule("li", "", f"{IN_R1}(?<=[cdeghkmnrt])"),
]
DERIVED_SUFFIXES = [
    *_build_rules(
        IN_R1,
        {
            "tional": "tion",
            "ational": "ate",
            "alize": "al",
            "icate iciti ical": "ic",
            "ful ness": "",
        },
    ),
    SuffixRule("ative", "", IN_R2),
]
PLAIN_SUFFIXES = [
    *_build_rules(
        IN_R2,
        {"al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize": ""},
    ),
    SuffixRule("ion", "", f"{IN_R2}(?<=[st])"),
]
FINAL_LETTERS = [
    SuffixRule("e", "", f"{IN_R2}|{IN_R1}(?<!{SHORT_SYLLABLE})"),
    SuffixRule("l", "", f"{IN_R2}(?<=l)"),
]
EARLY_STEPS = (POSSESSIVES, PLURALS, VERB_ENDINGS)
LATE_STEPS = (FINAL_Y, DOUBLE_SUFFIXES, DERIVED_SUFFIXES, PLAIN_SUFFIXES, FINAL_LETTERS)


@cache
def stem(token: str) -> Column:
    """Return the stem of the lowercase token in the named column; it may be empty, never null."""
    return _stem_token(F.col(token))


def _stem_token(token: Column) -> Column:
    exceptions = IRREGULAR_STEMS | {word: word for word in INVARIANT_WORDS}
    may_change = _may_apply(token, *EARLY_STEPS, *LATE_STEPS) | token.startswith("'")
    stemmed = _apply_steps(
        token, _mark_consonant_y, _strip_inflections, _strip_derivations
    )
    result = (
        F.when(~may_change | (F.length(token) <= 2), token)
        .when(token.isin(*exceptions), _to_map_column(exceptions)[token])
        .otherwise(F.replace(stemmed, F.lit("Y"), F.lit("y")))
    )
    # Keep the stem non-nullable: a nullable join key would be evaluated again for the null filter.
    return F.coalesce(result, F.lit(""))


def _apply_steps(word: Column, *steps: Callable[[Column], Column]) -> Column:
    # Each step references its input many times. Transforming a single-element array binds it to a
    # lambda variable; nesting the steps directly would grow the expression tree exponentially.
    return reduce(F.transform, steps, F.array(word))[0]


def _mark_consonant_y(word: Column) -> Column:
    marked = F.regexp_replace(F.regexp_replace(word, "^'", ""), f"(^|{VOWEL})y", "$1Y")
    return F.when(word.startswith("'") | word.contains("y"), marked).otherwise(word)


def _strip_inflections(word: Column) -> Column:
    stripped = _apply_steps(
        word, partial(_apply_rules, POSSESSIVES), _strip_plural, _strip_verb_ending
    )
    return F.when(_may_apply(word, *EARLY_STEPS), stripped).otherwise(word)


def _strip_derivations(word: Column) -> Column:
    stripped = _apply_steps(
        word, *[partial(_apply_rules, rules) for rules in LATE_STEPS]
    )
    return F.when(_may_apply(word, *LATE_STEPS), stripped).otherwise(word)


def _strip_plural(word: Column) -> Column:
    keeps_ie = (word.endswith("ied") | word.endswith("ies")) & (F.length(word) <= 4)
    return F.when(keeps_ie, F.left(word, F.length(word) - 1)).otherwise(
        _apply_rules(PLURALS, word)
    )


def _strip_verb_ending(word: Column) -> Column:
    def fix_stem_ending(base: Column) -> Column:
        needs_e_pattern = rf"(?:at|bl|iz)\z|^{BEFORE_R1}(?<={SHORT_SYLLABLE})\z"
        return (
            F.when((base == word) | word.isin(*NOT_VERB_FORMS), word)
            .when(base.rlike(needs_e_pattern), F.concat(base, F.lit("e")))
            .otherwise(F.regexp_replace(base, r"([bdfgmnprt])\1\z", "$1"))
        )

    return _apply_steps(_apply_rules(VERB_ENDINGS, word), fix_stem_ending)


def _apply_rules(rules: list[SuffixRule], word: Column) -> Column:
    """Apply one step's suffix rules to ``word``."""
    replacements = {rule.suffix: rule.replacement for rule in rules if rule.replacement}

    def append_replacement(base: Column) -> Column:
        suffix = F.substr(word, F.length(base) + 1)
        return F.concat(
            base, F.coalesce(_to_map_column(replacements)[suffix], F.lit(""))
        )

    base = F.regexp_replace(word, _base_pattern(rules), "$1")
    rewritten = _apply_steps(base, append_replacement) if replacements else base
    return F.when(_may_apply(word, rules), rewritten).otherwise(word)


def _base_pattern(rules: list[SuffixRule]) -> str:
    """Build a regex capturing the text before the longest matching suffix, if its rule applies."""

    def exclude_longer_suffixes(suffix: str) -> str:
        longer = [rule.suffix for rule in rules if rule.suffix[1:].endswith(suffix)]
        return f"{suffix}(?<!{'|'.join(longer)})" if longer else suffix

    branches = []
    for prefix_pattern, rule_group in groupby(rules, key=lambda rule: rule.after):
        suffixes = "|".join(exclude_longer_suffixes(rule.suffix) for rule in rule_group)
        branches.append(rf"(?:{prefix_pattern})(?=(?:{suffixes})\z)")
    return f"(?s)^({'|'.join(branches)}).*"


def _may_apply(word: Column, *steps: list[SuffixRule]) -> Column:
    """Check whether ``word`` could match a suffix in ``steps``, using its last two letters."""
    suffixes = {rule.suffix for rules in steps for rule in rules}
    letters = sorted(suffix for suffix in suffixes if len(suffix) == 1)
    bigrams = sorted({suffix[-2:] for suffix in suffixes if suffix[-1] not in letters})
    conditions = [word.endswith(letter) for letter in letters]
    if bigrams:
        conditions.append(F.substring(word, -2, 2).isin(bigrams))
    return reduce(or_, conditions)


def _to_map_column(mapping: dict[str, str]) -> Column:
    return F.str_to_map(
        F.lit(",".join(f"{key}:{value}" for key, value in mapping.items()))
    )
