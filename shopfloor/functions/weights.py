"""Product weight conversion to kilograms and shipping weight classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams per ounce as used by the product export's conversion (the fluid-ounce figure).
GRAMS_PER_OUNCE = 29.57
# Weight texts this long or longer are treated as unreadable and dropped.
MAX_WEIGHT_TEXT = 10
# Number patterns: ounce texts need a digit before a decimal point; multipacks do not.
OUNCE_NUMBER = r"(\d+\.\d+|\d+)"
MULTIPACK_NUMBER = r"(\d*\.?\d+)"
# A single quantity: a number, optional spaces, then kg, g, mg or no unit.
SINGLE_QUANTITY = r"^\s*([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(kg|mg|g)?\s*$"
# Shipping classes by weight in kg: Light below 2, Mid_Sized below 40, Heavy below 140.
WEIGHT_CLASS_BOUNDS = (("Light", 2.0), ("Mid_Sized", 40.0), ("Heavy", 140.0))
HEAVIEST_CLASS = "Truck_Required"


def product_of_numbers(text: Column, pattern: str) -> Column:
    """Multiply every number the pattern finds in the text; null when it finds none."""
    numbers = F.regexp_extract_all(text, F.lit(pattern), 1)
    product = F.aggregate(numbers, F.lit(1.0), lambda acc, x: acc * x.cast("double"))
    return F.when(F.size(numbers) > 0, product)


def single_quantity_grams(text: Column) -> Column:
    """Grams for a number with unit kg, g, mg or none; null for any other text."""
    number = F.regexp_extract(text, SINGLE_QUANTITY, 1)
    unit = F.regexp_extract(text, SINGLE_QUANTITY, 2)
    exponent = F.when(unit == "kg", F.lit("e3")).when(unit == "mg", F.lit("e-3")).otherwise(F.lit(""))
    return F.when(text.rlike(SINGLE_QUANTITY), F.concat(number, exponent).cast("double"))


def readable_weight(raw: Column) -> Column:
    """True when the raw weight text is present and short enough to convert."""
    return raw.isNotNull() & (F.length(raw) < MAX_WEIGHT_TEXT)


def weight_to_kg(raw: Column) -> Column:
    """Kilograms from the product export's weight text, or null.

    One trailing dot is removed and ml is read as g. Ounce texts multiply
    their numbers by 29.57 g; multipack texts containing ``x`` multiply their
    numbers and are divided by 1000 before the final division, whatever their
    unit, as the export's conversion always did. Everything is then divided by
    1000 to give kilograms.
    """
    text = F.replace(F.regexp_replace(raw, r"\.$", ""), F.lit("ml"), F.lit("g"))
    grams = (F.when(text.contains("oz"), product_of_numbers(text, OUNCE_NUMBER) * GRAMS_PER_OUNCE)
             .when(text.contains("x"), product_of_numbers(text, MULTIPACK_NUMBER) / 1000)
             .otherwise(single_quantity_grams(text)))
    return F.when(readable_weight(raw), grams / 1000)


def weight_class(kg: Column) -> Column:
    """Light, Mid_Sized, Heavy or Truck_Required; null weight gives null."""
    expr = None
    for name, upper in WEIGHT_CLASS_BOUNDS:
        cond = kg < upper
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(kg >= WEIGHT_CLASS_BOUNDS[-1][1], F.lit(HEAVIEST_CLASS))
