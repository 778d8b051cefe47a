"""The nested point-of-sale location of a transaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.text import normalize_text

# Country of every location; the inputs carry none.
UNKNOWN_COUNTRY = "N/A"


def nest_location(
    latitude: Column | str, longitude: Column | str, city: Column | str, normalize: bool = True
) -> Column:
    """Struct of latitude, longitude, normalised city and the constant country.

    Pass ``normalize=False`` when ``city`` is already normalised.
    """
    city_col = F.col(city) if isinstance(city, str) else city
    return F.struct(
        (F.col(latitude) if isinstance(latitude, str) else latitude).alias("latitude"),
        (F.col(longitude) if isinstance(longitude, str) else longitude).alias("longitude"),
        (normalize_text(city_col) if normalize else city_col).alias("city"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
    )
