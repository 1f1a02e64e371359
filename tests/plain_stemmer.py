"""Pure-Python Porter2 stemmer based on the published spec, used to verify the Spark version."""

VOWELS = "aeiouy"
EXCEPTION_STEMS = {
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
} | {word: word for word in "sky news howe atlas cosmos bias andes".split()}
INVARIANT_AFTER_STEP_1A = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2 = dict(
    pair.split(">")
    for pair in """tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize
    ational>ate ation>ate ator>ate alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous
    iveness>ive iviti>ive biliti>ble bli>ble ogi>og fulli>ful lessli>less li>""".split()
)
STEP_3 = dict(
    pair.split(">")
    for pair in (
        "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful> ness> ative>"
    ).split()
)
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def _find_region_start(word, start):
    for i in range(start + 1, len(word)):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            return i + 1
    return len(word)


def _split_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix


def _has_vowel(part):
    return any(letter in VOWELS for letter in part)


def _ends_in_short_syllable(part):
    if len(part) == 2:
        return part[0] in VOWELS and part[1] not in VOWELS
    return (
        len(part) > 2
        and part[-3] not in VOWELS
        and part[-2] in VOWELS
        and part[-1] not in VOWELS + "wxY"
    )


def stem(word):
    if word in EXCEPTION_STEMS or len(word) <= 2:
        return EXCEPTION_STEMS.get(word, word)
    letters = list(word.removeprefix("'"))
    for i, letter in enumerate(letters):
        if letter == "y" and (i == 0 or letters[i - 1] in VOWELS):
            letters[i] = "Y"
    word = "".join(letters)
    prefixes = [p for p in ("gener", "commun", "arsen") if word.startswith(p)]
    r1 = len(prefixes[0]) if prefixes else _find_region_start(word, 0)
    r2 = _find_region_start(word, r1)

    word, _ = _split_suffix(word, ("'", "'s", "'s'"))
    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "s", "us", "ss"))
    if suffix == "sses":
        word = base + "ss"
    elif suffix in ("ied", "ies"):
        word = base + ("i" if len(base) > 1 else "ie")
    elif suffix == "s" and _has_vowel(base[:-1]):
        word = base
    if word in INVARIANT_AFTER_STEP_1A:
        return word

    base, suffix = _split_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and _has_vowel(base):
        word = base
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
            word = word[:-1]
        elif len(word) <= r1 and _ends_in_short_syllable(word):
            word += "e"

    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, STEP_2)
    valid_endings = {"ogi": ("l",), "li": tuple("cdeghkmnrt")}.get(suffix, "")
    if suffix and len(base) >= r1 and base.endswith(valid_endings):
        word = base + STEP_2[suffix]

    base, suffix = _split_suffix(word, STEP_3)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + STEP_3[suffix]

    base, suffix = _split_suffix(word, STEP_4)
    if suffix and len(base) >= r2 and (suffix != "ion" or base.endswith(("s", "t"))):
        word = base

    base, suffix = _split_suffix(word, ("e", "l"))
    if suffix == "e" and (
        len(base) >= r2 or len(base) >= r1 and not _ends_in_short_syllable(base)
    ):
        word = base
    elif suffix == "l" and len(base) >= r2 and base.endswith("l"):
        word = base
    return word.replace("Y", "y")
