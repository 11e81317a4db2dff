"""Cross-field validation of nutrition values, for errors that range checks cannot detect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import ProductSpec
from larder.functions.values import count_in_range

ENERGY = "energy_kcal"

# The general Atwater factors: kcal per gram.
KCAL_PER_GRAM = {"fat": 9.0, "carbohydrates": 4.0, "proteins": 4.0}
KJ_PER_KCAL = 4.184
MG_PER_GRAM = 1000.0

# Tolerances for rounding on labels, and for energy from fibre and polyols, which are not stored.
GRAM_TOLERANCE = 1.0
KCAL_TOLERANCE = 25.0
RELATIVE_TOLERANCE = 0.2

# Only treat a value as a unit error above this multiple of its upper bound. Closer to the bound,
# rounding or a typo is just as likely, and the value converted from mg would be too small for
# the energy check to verify.
MIN_EXCESS_RATIO = {"kJ": 1.05, "mg": 10.0}


def _compute_expected_energy(nutrients: Mapping[str, Column]) -> Column:
    return sum(nutrients[name] * factor for name, factor in KCAL_PER_GRAM.items())


def _is_energy_consistent(nutrients: Mapping[str, Column]) -> Column:
    expected_energy = _compute_expected_energy(nutrients)
    return (
        F.abs(nutrients[ENERGY] - expected_energy)
        <= KCAL_TOLERANCE + RELATIVE_TOLERANCE * expected_energy
    )


def _build_plausibility_rules(
    nutrients: Mapping[str, Column],
) -> list[tuple[str, Column, Column, Column]]:
    """Return a (name, violation condition, stated value, expected value) tuple for each rule."""
    energy = nutrients[ENERGY]
    sugars = nutrients["sugars"]
    carbohydrates = nutrients["carbohydrates"]
    total_grams = sum(nutrients[name] for name in KCAL_PER_GRAM)
    expected_energy = _compute_expected_energy(nutrients)
    sugars_exceed_carbs = sugars > carbohydrates + GRAM_TOLERANCE
    has_energy_mismatch = ~_is_energy_consistent(nutrients)
    matches_as_kj = (
        F.abs(energy / KJ_PER_KCAL - expected_energy)
        <= RELATIVE_TOLERANCE * expected_energy
    )
    return [
        ("sugars_exceed_carbohydrates", sugars_exceed_carbs, sugars, carbohydrates),
        (
            "more_than_100_grams",
            total_grams > 100 + GRAM_TOLERANCE,
            total_grams,
            F.lit(100.0),
        ),
        (
            "energy_in_kilojoules",
            has_energy_mismatch & matches_as_kj,
            energy,
            expected_energy,
        ),
        (
            "energy_mismatch",
            has_energy_mismatch & ~matches_as_kj,
            energy,
            expected_energy,
        ),
    ]


def find_implausible_products(products: DataFrame, key: str) -> DataFrame:
    """Return one row per product and violated `rule`, with the `stated` and `expected` values.

    sugars_exceed_carbohydrates  sugars exceed total carbohydrates, which include them
    more_than_100_grams          fat, carbohydrates and proteins sum to more than 100 g
    energy_in_kilojoules         energy matches the macronutrients only if interpreted as kJ
    energy_mismatch              energy does not match the macronutrients in either unit
    """
    rules = _build_plausibility_rules({name: F.col(name) for name in products.columns})
    rule_results = (
        F.struct(
            F.when(is_violated, rule).alias("rule"),
            stated.alias("stated"),
            expected.alias("expected"),
        )
        for rule, is_violated, stated, expected in rules
    )
    return products.select(key, F.inline(F.array(*rule_results))).dropna(subset="rule")


def unit_corrections(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return products that are invalid only because one `feature` was entered in kJ or mg.

    A `corrected_value` is suggested if the stored value is well above its upper bound, and the
    corrected product is in range and passes every rule in `find_implausible_products`.
    """
    nutrients = {name: F.col(name) for name in spec.columns}

    def build_correction(feature: str) -> Column:
        unit, factor = ("kJ", KJ_PER_KCAL) if feature == ENERGY else ("mg", MG_PER_GRAM)
        value = nutrients[feature]
        corrected = nutrients[feature] / factor
        upper_bound = spec.ranges[feature][1]
        has_violation = F.greatest(
            *(
                rule[1]
                for rule in _build_plausibility_rules(nutrients | {feature: corrected})
            )
        )
        is_unit_error = (
            (value > MIN_EXCESS_RATIO[unit] * upper_bound)
            & (corrected <= upper_bound)
            & ~has_violation
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            value.alias("stored_value"),
            F.when(is_unit_error, unit).alias("likely_unit"),
            corrected.alias("corrected_value"),
        )

    with_one_invalid_feature = products.filter(
        count_in_range(spec.ranges) == len(spec.features) - 1
    )
    corrections = F.inline(F.array(*map(build_correction, spec.columns)))
    return with_one_invalid_feature.select(spec.key, corrections).dropna(
        subset="likely_unit"
    )
