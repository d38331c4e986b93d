"""Graph analyses: linking roster records into identities, ranking codes along care pathways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.components import component_labels
from carelake.session import shared_dir


def identity_links(patients_clean: DataFrame) -> DataFrame:
    """(patient_id, match_key) pairs: rows sharing a key describe the same person.

    The key is lower-cased first and last name, age and trimmed upper-cased
    state, and exists only when all four are present.
    """
    parts = [F.lower("first_name"), F.lower("last_name"), F.col("age").cast("string"), F.upper(F.trim("state"))]
    complete = F.lit(True)
    for p in parts:
        complete = complete & p.isNotNull()
    key = F.when(complete, F.to_json(F.array(*parts)))
    return patients_clean.select("patient_id", key.alias("match_key")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(patient_id, label, members): the smallest id of each id's component and its number of ids.

    Ids that share a match key are each linked to the smallest of them. Most ids share none, so
    only the few linked ones take part in the rounds of the search. Joins with tables of one row
    per patient are sort-merge joins: the compressed size of such a table's files can be far
    below the broadcast limit when its rows would fill the driver.
    """
    shared = links.where("match_key is not null").groupBy("match_key").agg(
        F.min("patient_id").alias("lowest"), F.max("patient_id").alias("highest")
    )
    shared = shared.where("lowest < highest").select("match_key", "lowest")
    pairs = links.join(shared.hint("merge"), "match_key").select(F.col("patient_id").alias("a"), F.col("lowest").alias("b"))
    linked = component_labels(pairs)
    sizes = linked.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    found = linked.join(sizes.hint("merge"), "label").select(F.col("node").alias("patient_id"), "label", "members")
    nodes = links.select("patient_id").distinct()
    return nodes.join(found.hint("merge"), "patient_id", "left").select(
        "patient_id", F.coalesce("label", "patient_id").alias("label"), F.coalesce("members", F.lit(1)).alias("members")
    )


def patient_identity_clusters(patients_clean: DataFrame) -> DataFrame:
    """One row per distinct clean patient id: its cluster (smallest id in it) and cluster size."""
    shared_dir(patients_clean.sparkSession)
    labels = connected_components(identity_links(patients_clean).checkpoint())
    return labels.select("patient_id", F.col("label").alias("cluster_id"), F.col("members").alias("cluster_size"))


def code_transitions(procedures_clean: DataFrame) -> DataFrame:
    """Weighted edges code -> next code along each patient's care, over distinct (date, code).

    Consecutive pairs within a care day come from a window over that day's
    codes, and pairs across days from a window over the patient's days (last
    code of one day to the first of the next), so no window spans all of a
    patient's rows.
    """
    day_codes = (
        procedures_clean.where(F.col("procedure_date").isNotNull())
        .select("patient_id", "procedure_date", "procedure_code")
        .distinct()
    )
    in_day = Window.partitionBy("patient_id", "procedure_date").orderBy("procedure_code")
    within = day_codes.select(
        F.col("procedure_code").alias("src"), F.lead("procedure_code").over(in_day).alias("dst")
    ).where(F.col("dst").isNotNull())
    days = day_codes.groupBy("patient_id", "procedure_date").agg(
        F.min("procedure_code").alias("first_code"), F.max("procedure_code").alias("last_code")
    )
    by_day = Window.partitionBy("patient_id").orderBy("procedure_date")
    across = days.select(
        F.lag("last_code").over(by_day).alias("src"), F.col("first_code").alias("dst")
    ).where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    return within.unionByName(across).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def code_pathway_rank(
    procedures_clean: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, rounds_per_job: int = 4
) -> DataFrame:
    """PageRank of procedure codes over the transition graph, run to convergence.

    Edge weights are normalised per source; codes without out-edges spread
    their rank evenly over all codes; ranks sum to 1. The graph has one node
    per code, bounded by the catalogue. A round is one join of the ranks with
    the edges and one aggregate: codes without out-edges send their rank along
    an edge to a NULL destination, and that total is spread evenly by a window
    over the aggregated ranks (one row per code). Each round therefore reads
    the previous ranks once, so ``rounds_per_job`` rounds run as one job before
    the ranks are checkpointed and the largest change of the last round is
    compared with ``tolerance``.
    """
    edges = code_transitions(procedures_clean)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    nodes = (
        procedures_clean.where(F.col("procedure_date").isNotNull())
        .select(F.col("procedure_code").alias("code"))
        .distinct()
        .join(out_weight.withColumnRenamed("src", "code"), "code", "left")
        .select("code", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("code").alias("procedure_code"), F.lit(0.0).alias("rank"), "out_weight")
    to_codes = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")
    )
    to_everyone = nodes.where(F.col("out_weight") == 0).select(
        F.col("code").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("p")
    )
    probs = to_codes.unionByName(to_everyone).checkpoint()
    zero_inflow = nodes.select(F.col("code").alias("dst"), F.lit(0.0).alias("inflow"))
    everyone = Window.partitionBy()

    def one_round(ranks: DataFrame) -> DataFrame:
        sent = ranks.join(probs, ranks["code"] == probs["src"]).select(
            "dst", (F.col("rank") * F.col("p")).alias("inflow")
        )
        received = sent.unionByName(zero_inflow).groupBy("dst").agg(F.sum("inflow").alias("inflow"))
        dangling = F.coalesce(F.max(F.when(F.col("dst").isNull(), F.col("inflow"))).over(everyone), F.lit(0.0))
        return received.select(
            F.col("dst").alias("code"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("inflow") + dangling / n)).alias("rank"),
        ).where(F.col("code").isNotNull())

    ranks = nodes.select("code", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        for _ in range(rounds_per_job - 1):
            ranks = one_round(ranks)
        before = ranks
        ranks = one_round(before)
        compared = ranks.join(before.withColumnRenamed("rank", "before"), "code").select(
            "code", "rank", F.abs(F.col("rank") - F.col("before")).alias("change")
        ).checkpoint()
        ranks = compared.select("code", "rank")
        delta = compared.select(F.max("change")).first()[0]
        if delta is None or delta < tolerance:
            break
    return ranks.join(nodes, "code").select(F.col("code").alias("procedure_code"), "rank", "out_weight")
