"""Conversion of rouble amounts to Russian words, as printed on sale documents.

An amount is split into groups of three digits. The 1,000 possible phrases for each group are
precomputed when the plan is built, so each row needs only four array lookups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from estate_analytics.functions.literals import collection_literal
from estate_analytics.functions.numeric import integer_divide

MAX_AMOUNT = 2_147_483_647

# Russian numerals: 1 to 19, the tens from 20 and the hundreds.
MASCULINE = (
    "один два три четыре пять шесть семь восемь девять десять одиннадцать двенадцать тринадцать "
    "четырнадцать пятнадцать шестнадцать семнадцать восемнадцать девятнадцать"
).split()
FEMININE = ["одна", "две", *MASCULINE[2:]]
TENS = "двадцать тридцать сорок пятьдесят шестьдесят семьдесят восемьдесят девяносто".split()
HUNDREDS = (
    "сто двести триста четыреста пятьсот шестьсот семьсот восемьсот девятьсот".split()
)
ZERO = "ноль"

# Plural forms of each noun: one, few (two to four) and many (five or more).
BILLION = ("миллиард", "миллиарда", "миллиардов")
MILLION = ("миллион", "миллиона", "миллионов")
THOUSAND = ("тысяча", "тысячи", "тысяч")
ROUBLE = ("рубль", "рубля", "рублей")
LEGACY_MILLION = (" миллион", " миллион а", " миллион ов")


def round_to_roubles(cost: Column) -> Column:
    """Round the cost half to even, returning null if the result is negative or too large."""
    rounded = F.rint(cost)
    return F.when(rounded.between(0, MAX_AMOUNT), rounded.cast("long"))


def amount_in_words(amount: Column) -> Column:
    """Spell out an integer amount in standard Russian."""
    return _join_phrases(
        amount,
        F.when(amount == 0, ZERO),
        _spell_digit_group(
            amount, 10**9, lambda count: _spell_count(count, BILLION) if count else None
        ),
        _spell_digit_group(
            amount, 10**6, lambda count: _spell_count(count, MILLION) if count else None
        ),
        _spell_digit_group(
            amount,
            10**3,
            lambda count: _spell_count(count, THOUSAND, FEMININE) if count else None,
        ),
        _spell_digit_group(amount, 1, lambda count: _spell_count(count, ROUBLE)),
    )


def amount_in_legacy_words(amount: Column) -> Column:
    """Spell out an integer amount in the legacy format, for exact matching with older documents.

    That format uses masculine numerals throughout, detaches the ending of "million", declines
    "thousand" by the last digit only, writes billions as thousands of millions and omits "zero".
    """

    def spell_thousands(count: int) -> str | None:
        return (
            " ".join(
                [*_get_numeral_words(count), _get_plural_form(count % 10, THOUSAND)]
            )
            if count
            else None
        )

    return _join_phrases(
        amount,
        _spell_digit_group(amount, 10**9, spell_thousands),
        F.when(
            amount >= 10**6,
            _spell_digit_group(
                amount, 10**6, lambda count: _spell_count(count, LEGACY_MILLION)
            ),
        ),
        _spell_digit_group(amount, 10**3, spell_thousands),
        _spell_digit_group(amount, 1, lambda count: _spell_count(count, ROUBLE)),
    )


def _join_phrases(amount: Column, *phrases: Column) -> Column:
    return F.when(amount.isNotNull(), F.concat_ws(" ", *phrases))


def _spell_digit_group(
    amount: Column, scale: int, spell: Callable[[int], str | None]
) -> Column:
    """Look up the phrase for the three-digit group at the given scale, such as thousands."""
    phrases = collection_literal(
        [spell(count) for count in range(1000)], "array<string>"
    )
    return F.get(phrases, (integer_divide(amount, scale) % 1000).cast("int"))


def _spell_count(
    count: int, forms: Sequence[str], units: Sequence[str] = MASCULINE
) -> str:
    return " ".join([*_get_numeral_words(count, units), _get_plural_form(count, forms)])


def _get_numeral_words(count: int, units: Sequence[str] = MASCULINE) -> list[str]:
    hundreds, remainder = divmod(count, 100)
    tens, ones = divmod(remainder, 10) if remainder > len(units) else (0, remainder)
    lookups = ((HUNDREDS, hundreds - 1), (TENS, tens - 2), (units, ones - 1))
    return [words[index] for words, index in lookups if index >= 0]


def _get_plural_form(count: int, forms: Sequence[str]) -> str:
    one, few, many = forms
    is_teen = count % 100 // 10 == 1
    return many if is_teen else {1: one, 2: few, 3: few, 4: few}.get(count % 10, many)
