"""Companies that the register probably holds under several tax ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import KEY
from regista.operators.versions import is_open


def simple_name():
    """A function of a name column: letters and decimal digits only, in lower case and without accents.

    A pandas UDF, because Spark has no Unicode decomposition.
    """
    def simplify(names: pd.Series) -> pd.Series:
        from unicodedata import category, normalize
        kept = lambda c: category(c)[0] == "L" or category(c) == "Nd"
        return names.map(lambda t: None if t is None else "".join(filter(kept, normalize("NFD", t.lower()))))
    return F.pandas_udf(simplify, "string")


def duplicate_companies(history: DataFrame) -> DataFrame:
    """Companies with open versions of the same simple name and incorporation date under different tax ids.

    One row per name, date and company, with the number of companies in ``n_companies``. The groups
    are counted first and joined back, so a name that very many companies share is never one task's.
    """
    group = ["simple_name", "fh_contrato_social"]
    named = history.filter(is_open()).select(simple_name()("nb_razon_social").alias("simple_name"), "fh_contrato_social", KEY)
    members = named.filter("simple_name <> ''").distinct()
    several = members.groupBy(*group).agg(F.count(F.lit(1)).alias("n_companies")).filter("n_companies > 1")
    return members.join(several, group).select(*group, KEY, "n_companies")
