"""English stems by Porter2, the revised Porter stemmer, as column expressions.

Every step is a small function of one term, applied to an array of terms with
``transform``, so a step may name its term several times without repeating the
steps before it. Porter2 lets most endings go only where the word before them
is long enough: R1 is what follows the first consonant after a vowel, and R2
is the same within R1. An ending lies in R1 or R2 when the text before it
holds one or two such pairs, which a pattern can say.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

VOWEL, CONSONANT = "[aeiouy]", "[^aeiouy]"
PAIR = f".*?{VOWEL}{CONSONANT}"
# Beginnings after which R1 starts, wherever their first pair stands.
LONG_BEGINNINGS = "gener|commun|arsen"
R1 = f"(?:(?:{LONG_BEGINNINGS})|(?!{LONG_BEGINNINGS}){PAIR})"
R2 = f"{R1}{PAIR}"
SHORT_SYLLABLE = f"(?:{CONSONANT}{VOWEL}[^aeiouywxY]|^{VOWEL}{CONSONANT})"
SHORT_WORD = f"^(?:{CONSONANT}+{VOWEL}[^aeiouywxY]|{VOWEL}{CONSONANT}|{LONG_BEGINNINGS})$"

# Words with a stem of their own.
IRREGULAR = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl",
    "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos", "bias": "bias",
    "andes": "andes",
}
# Words that are finished once a plural s is gone.
FINISHED = ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]

# Ending, what replaces it, and what must stand before it.
DERIVED = [
    ("tional", "tion", R1), ("enci", "ence", R1), ("anci", "ance", R1), ("abli", "able", R1), ("entli", "ent", R1),
    ("izer", "ize", R1), ("ization", "ize", R1), ("ational", "ate", R1), ("ation", "ate", R1), ("ator", "ate", R1),
    ("alism", "al", R1), ("aliti", "al", R1), ("alli", "al", R1), ("fulness", "ful", R1), ("ousli", "ous", R1),
    ("ousness", "ous", R1), ("iveness", "ive", R1), ("iviti", "ive", R1), ("biliti", "ble", R1), ("bli", "ble", R1),
    ("ogi", "og", f"{R1}(?:.*l)?(?<=l)"), ("fulli", "ful", R1), ("lessli", "less", R1),
    ("li", "", f"{R1}(?:.*[cdeghkmnrt])?(?<=[cdeghkmnrt])"),
]
ADJECTIVES = [
    ("tional", "tion", R1), ("ational", "ate", R1), ("alize", "al", R1), ("icate", "ic", R1), ("iciti", "ic", R1),
    ("ical", "ic", R1), ("ful", "", R1), ("ness", "", R1), ("ative", "", R2),
]
REMAINING = [(ending, "", R2) for ending in (
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize").split()]
REMAINING.append(("ion", "", f"{R2}(?:.*[st])?(?<=[st])"))


def _plural(t: Column) -> Column:
    return (F.when(t.endswith("sses"), F.regexp_replace(t, "sses$", "ss"))
            .when(t.rlike("^..+ie[ds]$"), F.regexp_replace(t, "ie[ds]$", "i"))
            .when(t.rlike("ie[ds]$"), F.regexp_replace(t, "ie[ds]$", "ie"))
            .when(t.rlike("[us]s$"), t)
            .otherwise(F.regexp_replace(t, f"^(.*{VOWEL}.+)s$", "$1")))


def _cut_verb_ending(t: Column) -> Column:
    """The term without its ending, marked by a blank if its last letters need a look."""
    return (F.when(t.rlike("eed(?:ly)?$"), F.regexp_replace(t, f"^({R1}.*)eed(?:ly)?$", "$1ee"))
            .otherwise(F.regexp_replace(t, f"^(.*{VOWEL}.*?)(?:ed|edly|ing|ingly)$", "$1 ")))


def _mend_verb(t: Column) -> Column:
    cut = F.rtrim(t)
    return (F.when(~t.endswith(" "), t)
            .when(cut.rlike(f"(?:at|bl|iz)$|{SHORT_WORD}"), F.concat(cut, F.lit("e")))
            .otherwise(F.regexp_replace(cut, r"([bdfgmnprt])\1$", "$1")))


def _final_y(t: Column) -> Column:
    return F.regexp_replace(t, f"^(.+{CONSONANT})[yY]$", "$1i")


def _longest_ending(rules: list[tuple[str, str, str]]):
    """A step that replaces the longest of the listed endings, if enough stands before it."""
    def step(t: Column) -> Column:
        chosen = F
        for ending, new, before in sorted(rules, key=lambda rule: -len(rule[0])):
            chosen = chosen.when(t.endswith(ending), F.regexp_replace(t, f"^({before}.*){ending}$" if before in (R1, R2)
                                                                      else f"^({before}){ending}$", f"$1{new}"))
        return chosen.otherwise(t)
    return step


def _final_e_or_l(t: Column) -> Column:
    loose = t.rlike(f"^{R2}.*e$") | (t.rlike(f"^{R1}.*e$") & ~t.rlike(f"{SHORT_SYLLABLE}e$"))
    return F.when(loose, F.regexp_replace(t, "e$", "")).otherwise(F.regexp_replace(t, f"^({R2}(?:.*l)?(?<=l))l$", "$1"))


def _unless_finished(step):
    return lambda t: F.when(t.isin(FINISHED), t).otherwise(step(t))


STEPS = [_plural, *map(_unless_finished, [
    _cut_verb_ending, _mend_verb, _final_y, _longest_ending(DERIVED), _longest_ending(ADJECTIVES),
    _longest_ending(REMAINING), _final_e_or_l])]


def english_stems(terms: Column) -> Column:
    """The stem of every term of an array of lower-case terms, in order.

    Terms of one or two letters and terms with a digit are their own stems.
    A y at the start or after a vowel is a consonant, written Y meanwhile.
    """
    marked = F.transform(terms, lambda t: F.regexp_replace(t, f"^y|({VOWEL})y", "$1Y"))
    regular = reduce(F.transform, STEPS, marked)
    irregular = F.create_map(*[F.lit(x) for pair in IRREGULAR.items() for x in pair])
    return F.zip_with(terms, regular, lambda t, stem: (
        F.when((F.length(t) < 3) | t.rlike(r"\p{Nd}"), t)
        .otherwise(F.coalesce(F.element_at(irregular, t), F.translate(stem, "Y", "y")))))
