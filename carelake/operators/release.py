"""Claims for research without identities: keyed tokens, shifted dates and no small groups."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ["age_group", "gender", "state"]
SMALLEST_GROUP = 11


def keyed_hash(secret: str, text: Column) -> Column:
    """HMAC-SHA-256 of a text in hex, as built-in expressions."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have at most 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def shifted(day: str, secret: str) -> Column:
    """A date moved by 1 to 365 days either way, the same for all dates of a patient."""
    drawn = F.conv(F.substring(keyed_hash(secret, F.concat(F.lit("days:"), "patient_id")), 1, 12), 16, 10).cast("long") % 730
    return F.date_add(day, F.when(drawn < 365, drawn - 365).otherwise(drawn - 364).cast("int"))


def token(secret: str) -> Column:
    return keyed_hash(secret, F.concat(F.lit("patient:"), "patient_id")).alias("patient_token")


def released_groups(claims: DataFrame) -> DataFrame:
    """Groups that may be released, with the state to show for each.

    A state is hidden where too few patients share the group. What is then still too small, a
    group of hidden states included, is left out.
    """
    patients = F.count_distinct("patient_id").alias("patients")
    members = claims.select("patient_id", *GROUP).distinct()
    sized = members.groupBy(GROUP).agg(patients)
    shown = sized.select(*GROUP, F.when(F.col("patients") >= SMALLEST_GROUP, F.col("state")).alias("shown_state"))
    of_shown = ["age_group", "gender", "shown_state"]
    enough = joined(members, shown, GROUP).groupBy(of_shown).agg(patients).where(F.col("patients") >= SMALLEST_GROUP)
    return joined(shown, enough.drop("patients"), of_shown)


def joined(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys of which NULL is a value like any other."""
    renamed = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.join(renamed, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])).drop(*[f"_{k}" for k in keys])


def research_extract(claims_enriched: DataFrame, procedures_clean: DataFrame, secret: str, target_root: str) -> DataFrame:
    """Write claims and procedures for release under ``target_root``, and return the claims.

    Equal patient ids get equal tokens, which nobody can compute without the secret. Gender and
    state are trimmed and upper-cased. No group of equal age group, gender and state has fewer
    than 11 patients. Neither ids nor the secret are written. The same secret gives the same rows.
    """
    rows = claims_enriched.withColumns({c: F.upper(F.trim(c)) for c in ("gender", "state")})
    released = joined(rows, released_groups(rows), GROUP)
    claims = released.select(
        token(secret),
        "age_group",
        "gender",
        F.col("shown_state").alias("state"),
        shifted("claim_date", secret).alias("care_date"),
        "claim_amount",
        "claim_status",
        "related_procedures",
    )
    claims.write.parquet(f"{target_root}/claims")
    claims = claims.sparkSession.read.parquet(f"{target_root}/claims")
    procedures = procedures_clean.select(
        token(secret), "procedure_code", shifted("procedure_date", secret).alias("care_date")
    )
    tokens = claims.select("patient_token").distinct()
    procedures.join(tokens, "patient_token", "left_semi").write.parquet(f"{target_root}/procedures")
    return claims
