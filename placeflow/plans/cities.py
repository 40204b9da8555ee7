"""City names and states put right by what most places of the same postal district say."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from placeflow.functions import columns as C
from placeflow.operators.dedup import dedup_by_ref
from placeflow.session import ship_package


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as single characters where there is one (Unicode NFC)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _district() -> F.Column:
    """The first three characters of a postcode; null if it has fewer."""
    code = C.utrim("postcode")
    return F.when(F.length(code) >= 3, F.left(code, F.lit(3)))


def district_cities(places: DataFrame) -> DataFrame:
    """(source, ref, ord, district, city) of the places that have a city and a postal district; cities in one form."""
    ship_package(places.sparkSession)
    named = dedup_by_ref(places).select("source", "ref", "ord", _district().alias("district"), F.lower(C.collapse_ws("city")).alias("city"))
    return named.where("district is not null and city != ''").withColumn("city", _composed("city"))


def reconcile_names(cities: DataFrame) -> DataFrame:
    """Misspelt names among (district, city), a row for each place: (district, city, correct_city, places).

    A name is misspelt if one with more places in the district differs from it
    by one inserted, deleted or replaced character; the most frequent of those is
    the correct one, the first by code points if tied.

    Such names are equal once each has lost one character at most.  So names
    meet on what is left of them, and not all with all.
    """
    counted = cities.groupBy("district", "city").agg(F.count("*").alias("places"))
    size = F.length("city")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substr("city", F.lit(1), i - 1), F.substr("city", i + 1)))
    forms = counted.withColumn("form", F.explode(F.array_distinct(F.array_append(shorter, F.col("city")))))
    others = forms.select("district", "form", F.col("city").alias("other"), F.col("places").alias("other_places"))
    pairs = forms.join(others, ["district", "form"]).where("other_places > places").where(F.levenshtein("city", "other") == 1)
    best = F.min_by("other", F.struct(-F.col("other_places"), "other")).alias("correct_city")
    return pairs.groupBy("district", "city").agg(best, F.first("places").alias("places"))


def infer_missing_states(places: DataFrame) -> DataFrame:
    """The state of each place that lacks one: (source, ref, state, agreeing, witnesses).

    Witnesses are places of any chain with a state, in the same city and postal
    district; the state that most of them name is taken, the first by code
    points if tied.  Witnesses are counted per state before they meet the places.
    """
    rows = dedup_by_ref(places).select("source", "ref", C.trimmed_or_null("state").alias("state"),
                                       F.lower(C.trimmed_or_null("city")).alias("city"), _district().alias("district"))
    named = rows.where("state is not null and city is not null and district is not null").groupBy("city", "district", "state").agg(F.count("*").alias("n"))
    votes = named.groupBy("city", "district").agg(F.min(F.struct((-F.col("n")).alias("less"), "state")).alias("most"), F.sum("n").alias("all"))
    found = rows.where("state is null").drop("state").join(votes, ["city", "district"], "left")
    return found.select("source", "ref", F.col("most.state").alias("state"), F.coalesce(-F.col("most.less"), F.lit(0)).alias("agreeing"),
                        F.coalesce("all", F.lit(0)).alias("witnesses"))
