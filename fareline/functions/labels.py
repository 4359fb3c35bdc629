"""Weather categories and the French display labels used in marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels for the comparison charts, starting with January.
MONTH_LABELS = ("Jan", "Fev", "Mar", "Avr")

HEAVY_RAIN_MM = 5


def rain_category_conditions(precip_mm: Column) -> dict[str, Column]:
    """Return a condition for each daily rain category. Null precipitation matches none of them."""
    return {
        "dry": precip_mm <= 0,
        "light": (precip_mm > 0) & (precip_mm <= HEAVY_RAIN_MM),
        "heavy": precip_mm > HEAVY_RAIN_MM,
    }


def precipitation_band(precip_mm: Column) -> Column:
    """Label daily precipitation as heavy, light or dry. Null defaults to dry."""
    conditions = rain_category_conditions(precip_mm)
    return (
        F.when(conditions["heavy"], "Pluie forte")
        .when(conditions["light"], "Pluie légère")
        .otherwise("Sec")
    )


def temperature_band(celsius: Column) -> Column:
    """Label a mean temperature as freezing, cold, cool or mild. Null defaults to mild."""
    return (
        F.when(celsius < 0, "Gel")
        .when(celsius < 5, "Froid")
        .when(celsius < 15, "Frais")
        .otherwise("Doux")
    )


def month_label(month_number: Column) -> Column:
    """Return the abbreviated month name for January to April, or null for later months."""
    return F.get(F.lit(list(MONTH_LABELS)), month_number - 1)
