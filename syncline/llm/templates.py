"""Normalize text to a template by replacing numbers, names and units with typed placeholders."""

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
AMOUNT = "<amount>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()

# Units of currency, proportion, length, mass, volume, time and speed. Unit names also match with a plural "s".
UNIT_SIGNS = "$ € £ ¥ % ° percent mm cm km ft foot feet inch inches mg kg lb lbs oz ml mph kph".split()
UNIT_NAMES = """
    cent dollar euro pound degree millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    yard mile milligram gram kilogram ounce ton tonne milliliter millilitre liter litre pint gallon
    second minute hour day week month year
""".split()

# English words that are capitalized because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    a an the this that these those each every all some he she it they we you his her its their there
    what which who when where why how if and but or so then after before while in on at to of for from with by as
    is are was were do does did can will find compute calculate solve given let suppose
""".split()

_UNITS = [*UNIT_SIGNS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
_CURRENCIES = "$€£¥"

# A word is a run of letters, a numeric literal, a unit symbol, or a single Chinese or Japanese character.
_LETTER_PATTERN = r"[[\p{L}\p{M}]&&[^\x{3040}-\x{9FFF}]]"
_DIGITS_PATTERN = r"[0-9]++(?:[.,][0-9]+)*+"
_WORD_PATTERN = rf"[a-z]++{_LETTER_PATTERN}*+|{_LETTER_PATTERN}++|{_DIGITS_PATTERN}|[{_CURRENCIES}%°\x{{3040}}-\x{{9FFF}}]"


def _build_word_alternation(words: list[str]) -> str:
    return f"(?i:{_build_trie_pattern(words)})(?!{_LETTER_PATTERN})"


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie-based regex for ``words`` so that shared prefixes are matched only once."""
    by_first_char = groupby(sorted(set(words)), lambda word: word[:1])
    branches = [
        first_char
        and re.escape(first_char) + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in by_first_char
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


# A placeholder can span multiple words: "twenty-five", "$5" or "7 euros", "Mary Ann".
_NUMBER_PATTERN = rf"(?:{_DIGITS_PATTERN}|{_build_word_alternation(NUMBER_WORDS)})(?:(?:[ -]|(?<=hundred|thousand) and ){_build_word_alternation(NUMBER_WORDS)})*+"
_QUANTITY_PATTERN = rf"(?:[{_CURRENCIES}] ?)?{_NUMBER_PATTERN}(?:[ -]?{_build_word_alternation(_UNITS)}(?![0-9]))?"
_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!{_build_word_alternation(SENTENCE_OPENERS + NUMBER_WORDS + _UNITS)}){_LETTER_PATTERN}++"
_TOKEN_PATTERN = rf"(?![\s.,])(?:{_QUANTITY_PATTERN}|{_NAME_PATTERN}(?:[ -]{_NAME_PATTERN})*+|{_WORD_PATTERN})"


def extract_words(text: Column) -> Column:
    """Extract lowercased words from ``text``, skipping punctuation."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), lambda word: F.lower(word)
    )


def extract_tokens(text: Column) -> Column:
    """Tokenize ``text``, preserving case and treating each multi-word number, amount or name as one token."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def template_of(tokens: Column) -> Column:
    """Replace each token with its placeholder, or lowercase it if none applies. ``tokens`` is evaluated twice."""

    def normalize_token(token: Column, lowercased: Column) -> Column:
        starts_with_digit_or_currency = F.ascii(token).isin(
            [ord(char) for char in f"0123456789{_CURRENCIES}"]
        )
        is_compound = token.contains(" ") | token.contains("-")
        is_placeholder_candidate = (
            (token != lowercased)
            | lowercased.isin(NUMBER_WORDS + _UNITS)
            | starts_with_digit_or_currency
            | is_compound
        )
        return (
            F.when(~is_placeholder_candidate, lowercased)
            .when(lowercased.isin(_UNITS), UNIT)
            .when(token.rlike(f"^{_NUMBER_PATTERN}$"), NUMBER)
            .when(token.rlike(f"^{_QUANTITY_PATTERN}"), AMOUNT)
            .when(
                token.rlike(r"^\p{Lu}\p{Ll}") & ~lowercased.isin(SENTENCE_OPENERS), NAME
            )
            .otherwise(lowercased)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def is_placeholder(kind: Column) -> Column:
    """Return whether a template element is a placeholder. Regular tokens never start with ``<``."""
    return kind.startswith("<")
