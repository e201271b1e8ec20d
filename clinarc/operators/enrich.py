"""Enrichment of facts with patient birth dates and age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_birth_date(facts: DataFrame, patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Left equi-join of facts with the patients' birth dates.

    Only (patient_id, birth_date) of the patients is read.  No broadcast is
    forced: the patient table grows with the data, so adaptive execution
    broadcasts it only when its measured size is under the threshold, and
    splits the hot patient's partition otherwise.
    """
    births = patients.select(F.col(key).alias("_pid"), F.col("birth_date").alias("_birth_date"))
    joined = facts.join(births, facts[key] == births["_pid"], "left")
    return joined.drop("_pid")
