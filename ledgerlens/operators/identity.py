"""Donor keys that likely belong to one person.

The register's only identity is the exact (name, postal code) pair, so the
same person appears as several donors when a name is typed with another case,
spacing or accent form, or when the person moves.  Keys are linked by two
rules:

* variant: equal after normalisation of both the name (accents and combining
  marks removed, lower case, spaces collapsed) and the postal code (spaces
  removed, upper case);
* move: same normalised name, another normalised postal code, and giving
  periods that follow each other without overlap (the later code starts after
  the earlier one stops).

Both rules only ever link keys that share a normalised name, so a cluster is a
run of consecutive code groups of one name ordered by first year; the run is
found with a window over the code groups of the name (gaps and islands), which
gives the transitive closure without pairing keys or iterating.  Keys without a
name, or with the register's placeholder for one, are never linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import AMOUNT, NAME, PARTY, POSTAL, SNAPSHOT, YEAR
from ledgerlens.functions.columns import join_null_safe
from ledgerlens.functions.joins import by_donor
from ledgerlens.operators.cohorts import PARTY_TOTALS_COLUMNS, Y, _totals, with_latest_year

# Accented letters of French names and their base letters, for composed forms;
# decomposed forms lose their combining marks instead.
ACCENTED = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿÀÂÄÁÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜÝ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY"

# Normalised names that stand for no one in particular.
NAMELESS = ("", "anonyme")


def normal_name(name: Column) -> Column:
    """Name without accents or combining marks, lower case, single spaces, trimmed."""
    bare = F.regexp_replace(F.translate(name, ACCENTED, PLAIN), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.lower(bare), r"\s+", " "))


def normal_postal(code: Column) -> Column:
    """Postal code without spaces, upper case."""
    return F.upper(F.regexp_replace(code, r"\s", ""))


def donor_identity_clusters(clean: DataFrame) -> DataFrame:
    """One row per donor key with its cluster and why it was linked.

    Columns: cluster_id (the smallest key of the cluster, as JSON), nom_prenom,
    code_postal, nom_normalise, code_normalise, premiere_annee, derniere_annee,
    cles (keys in the cluster), lien ('seul', 'variante' or 'demenagement').
    """
    keys = (
        clean.filter(F.col(YEAR).isNotNull())
        .groupBy(NAME, POSTAL)
        .agg(F.min(YEAR).alias("premiere_annee"), F.max(YEAR).alias("derniere_annee"))
        .withColumns({"nom_normalise": normal_name(F.col(NAME)), "code_normalise": normal_postal(F.col(POSTAL))})
    )
    groups = keys.groupBy("nom_normalise", "code_normalise").agg(
        F.min("premiere_annee").alias("__g_first"),
        F.max("derniere_annee").alias("__g_last"),
        F.count(F.lit(1)).alias("__g_keys"),
    )
    by_start = Window.partitionBy("nom_normalise").orderBy("__g_first", F.col("code_normalise").asc_nulls_first())
    linked = groups.withColumn("__prev_last", F.lag("__g_last").over(by_start)).withColumn(
        "__moved",
        F.col("__prev_last").isNotNull() & F.col("code_normalise").isNotNull() & (F.col("__g_first") > F.col("__prev_last")),
    )
    runs = linked.withColumn(
        "__run", F.sum(F.when(F.col("__moved"), 0).otherwise(1)).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Null-safe on both keys: a missing name or postal code is still a key.
    run_of = runs.select(
        F.col("nom_normalise").alias("__r_nom"), F.col("code_normalise").alias("__r_code"), "__run"
    )
    members = keys.join(
        run_of,
        F.col("nom_normalise").eqNullSafe(F.col("__r_nom")) & F.col("code_normalise").eqNullSafe(F.col("__r_code")),
    ).drop("__r_nom", "__r_code")
    # JSON leaves out what is null, so a missing value and an empty one make different ids.
    key_text = F.to_json(F.struct(NAME, POSTAL))
    nameless = F.coalesce(F.col("nom_normalise"), F.lit("")).isin(*NAMELESS)
    cluster = Window.partitionBy("nom_normalise", "__run", F.when(nameless, key_text))
    out = members.withColumns(
        {
            "cluster_id": F.min(key_text).over(cluster),
            "cles": F.count(F.lit(1)).over(cluster),
            "__codes_differ": F.min(F.coalesce("code_normalise", F.lit(""))).over(cluster)
            != F.max(F.coalesce("code_normalise", F.lit(""))).over(cluster),
        }
    )
    lien = F.when(F.col("cles") == 1, F.lit("seul")).when(F.col("__codes_differ"), F.lit("demenagement")).otherwise(
        F.lit("variante")
    )
    return out.select(
        "cluster_id", NAME, POSTAL, "nom_normalise", "code_normalise", "premiere_annee", "derniere_annee",
        F.col("cles").cast("long"), lien.alias("lien"),
    )


def identity_adjusted_totals(clean: DataFrame) -> DataFrame:
    """Party totals with new and returning donors decided per identity cluster.

    A year-Y row is returning when any key of its cluster gave to the party
    before Y, so a donor who moved or whose name was typed another way is
    not counted as new.  Amounts and row counts equal those of the plain
    party totals; only the split between new and returning can move.
    Columns: those of the party totals, then nouveaux_par_cle, the new donors
    counted by exact key as the plain totals do.

    Rows are first summed up by donor key, and only these sums take their
    cluster, in a join on the key (a sort-merge join at scale).
    """
    is_y = F.col(YEAR) == F.col(Y)
    per_key = by_donor(with_latest_year(clean)).groupBy(SNAPSHOT, Y, NAME, POSTAL, PARTY).agg(
        F.min(YEAR).alias("__key_first"),
        F.count_if(is_y).alias("__key_rows"),
        F.sum(F.when(is_y, F.col(AMOUNT))).alias("__key_amount"),
        F.count_if(is_y & F.col(AMOUNT).isNull()).alias("__key_nulls"),
    )
    clusters = donor_identity_clusters(clean).select(NAME, POSTAL, "cluster_id")
    per_cluster = join_null_safe(per_key, clusters, [NAME, POSTAL]).groupBy(SNAPSHOT, Y, "cluster_id", PARTY).agg(
        F.min("__key_first").alias("__first"),
        F.sum("__key_rows").alias("__rows"),
        F.sum("__key_amount").alias("__amount"),
        F.sum("__key_nulls").alias("__nulls"),
        F.sum(F.when(F.col("__key_first") < F.col(Y), 0).otherwise(F.col("__key_rows"))).alias("nouveaux_par_cle"),
    )
    summary = per_cluster.filter(F.col("__rows") > 0).withColumn("__returning", F.col("__first") < F.col(Y))
    return _totals(summary, [], ("nouveaux_par_cle",)).select(*PARTY_TOTALS_COLUMNS, "nouveaux_par_cle")
