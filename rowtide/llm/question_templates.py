"""Template normalization that replaces numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a sequence of letters, a number with its separators, or a unit symbol.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# English numerals. "One" is excluded because it is usually a pronoun.
NUMERALS = (
    """zero two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time and currency: symbols, and English names with their plurals.
UNIT_SIGNS = "% $ € £ ¥ ° mm cm km ft yd mph kph mg kg oz lb lbs ml percent".split()
UNIT_NAMES = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile gram kilogram ounce pound ton milliliter liter litre cup pint quart gallon second minute
    hour day week month year cent dollar euro degree""".split()
)
UNITS = [
    *UNIT_SIGNS,
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *("inch", "inches", "foot", "feet"),
]
# Common sentence-initial English words, which are not treated as names when capitalized.
SENTENCE_OPENERS = (
    """the an this that these those each every all some he she it we you they his
    her its our their there if then when while after before in on at for from to with by of and but
    or so how what which who why where is are was were do does did find""".split()
)


def extract_words(text: Column) -> Column:
    """Tokenize a text into words, preserving case and dropping punctuation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def template_word(written: Column, lowered: Column) -> Column:
    """Return a word's placeholder, or its lowercase form if none applies.

    Any capitalized word that is not a unit, number or sentence opener is treated as a name.
    """
    is_name = (
        (written != lowered)
        & ~lowered.isin(SENTENCE_OPENERS)
        & written.rlike(r"^\p{Lu}\p{Ll}")
    )
    # Apart from units, only words that start with a digit sort before ":".
    is_number = (lowered < ":") | lowered.isin(NUMERALS)
    return (
        F.when(lowered.isin(UNITS), UNIT)
        .when(is_number, NUMBER)
        .when(is_name, NAME)
        .otherwise(lowered)
    )
