"""Entity resolution for person records.

1. Blocking: records whose names are equal or one edit apart share a block. Case, whitespace and
   accents are ignored.
2. Candidate generation: a name alone is never enough, so records are compared if they share a block
   and also a year or a collaborator. This covers every possible match, regardless of id order.
3. Scoring: a pair matches if its score reaches `MIN_MATCH_SCORE` and its years do not conflict.
4. Clustering: connected matches form an identity, and the record with the most credits survives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions.text import folded_name
from creditroll.graph.components import label_connected_components
from creditroll.operators.joins import lookup_join, grid_salted_join
from creditroll.operators.keyed import first_per_key, deterministic_max_by
from creditroll.runtime.scratch import materialise, resolve_output_dir
from creditroll.runtime.session import run_concurrently
from creditroll.runtime.sizing import repartition_for_compute
from creditroll.schema import TABLES
from creditroll.sources.store import TableStore
from creditroll.sources.tables import Catalog, read_catalog

# Score components for records `a` and `b`. Name and profession alone never produce a match, because
# different people often share a name. The more frequent a name is, the lower it scores.
MATCH_SCORE_RULES = {
    "name": "if(a.folded = b.folded, 5, 3) - log2(block_size - 1) / 2",
    "birth_year": "if(a.birth_year = b.birth_year, 5, 0)",
    "death_year": "if(a.death_year = b.death_year, 2, 0)",
    "collaborators": "4 * least(shared_ties, 1)",
    "professions": "coalesce(2 * int(arrays_overlap(a.professions, b.professions)) - 1, 0)",
}
MIN_MATCH_SCORE = 7
# A collaborator's weight is at most 1. It decays to zero as the crew size or the collaborator's
# title count reaches these cutoffs, because unrelated people also share such collaborators.
CREW_SIZE_CUTOFF = 50
CAREER_SIZE_CUTOFF = 100

# In larger blocks the name score is too low for equal years and professions to produce a match.
_MAX_YEAR_MATCH_BLOCK_SIZE = 1 + 4 ** (5 + 5 + 2 + 1 - MIN_MATCH_SCORE)


def resolve_person_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each person record to a canonical identity and write the merged person tables.

    `identity_id` is the surviving record, which inherits the years and links of its duplicates. The
    merged tables are written to `output_dir`; pass the catalogue's directory to apply them in place.
    """
    catalog = read_catalog(spark, data_dir)
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    with store.publish() as draft:
        identities_df = draft.replace("person_identities", find_identities(catalog))
        survivors_df = identities_df.filter("person_id = identity_id").select(
            *TABLES["persons"].columns
        )
        id_mapping_df = identities_df.filter("identity_records > 1").select(
            "person_id", "identity_id"
        )

        def replace_links(table_name: str) -> None:
            draft.replace(table_name, _remap_links(catalog, table_name, id_mapping_df))

        run_concurrently(
            spark,
            lambda: draft.replace("persons", survivors_df),
            lambda: replace_links("person_profession"),
            lambda: replace_links("person_content"),
        )
    return identities_df


def find_identities(catalog: Catalog) -> DataFrame:
    """Return every person record with its `identity_id` and merged birth and death years."""
    credit_counts_df = (
        catalog["person_content"]
        .groupBy("person_id")
        .agg(F.count("*").alias("credits"))
    )
    persons_df = materialise(
        catalog["persons"]
        .join(credit_counts_df, "person_id", "left")
        .fillna(0, ["credits"])
        .withColumn("folded", folded_name("name"))
    )
    blocks_df = materialise(_build_name_blocks(persons_df))
    candidate_ids_df = materialise(blocks_df.select("person_id").distinct())
    attributes_df = materialise(
        _get_match_attributes(catalog, persons_df, candidate_ids_df)
    )
    matches_df = _filter_matching_pairs(
        _build_candidate_pairs(
            blocks_df,
            attributes_df,
            _get_weighted_collaborators(catalog, candidate_ids_df),
        ),
        attributes_df,
    )
    memberships_df = matches_df.select(
        F.explode(F.array("id_a", "id_b")).alias("node"),
        F.struct("id_a", "id_b").alias("group"),
    )
    labels_df = label_connected_components(
        materialise(memberships_df)
    ).withColumnRenamed("node", "person_id")
    members_df = materialise(
        _split_conflicting_clusters(persons_df.join(labels_df, "person_id"))
    )

    identities_df = members_df.groupBy("label").agg(
        deterministic_max_by("struct(nconst, person_id)", "credits").alias("survivor"),
        F.count("*").alias("records"),
        F.max("birth_year").alias("born"),
        F.max("death_year").alias("died"),
    )
    resolved_df = lookup_join(
        members_df.select("person_id", "label"), identities_df, "label"
    )
    return persons_df.join(resolved_df, "person_id", "left").selectExpr(
        "person_id",
        "nconst",
        "name",
        "coalesce(survivor.person_id, person_id) AS identity_id",
        "coalesce(survivor.nconst, nconst) AS identity_nconst",
        "coalesce(records, 1) AS identity_records",
        "coalesce(born, birth_year) AS birth_year",
        "coalesce(died, death_year) AS death_year",
    )


def _build_name_blocks(persons_df: DataFrame) -> DataFrame:
    """Return `person_id`, `block` and `block_size` for blocks with more than one record.

    Two names are one insertion, deletion, substitution or transposition apart only if deleting at
    most one character from each makes them equal, so these deletion variants are the blocking keys.
    """
    names_df = persons_df.select("person_id", "folded").filter("folded <> ''")
    # Deleting any character in a run of repeats gives the same variant, so delete only the last.
    is_distinct_variant = (
        "cut = 0 OR substr(folded, cut, 1) <> substr(folded, cut + 1, 1)"
    )
    variants_df = (
        repartition_for_compute(names_df.groupBy("folded").count())
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("folded"))))
        .filter(is_distinct_variant)
        .withColumn(
            "block",
            F.expr("xxhash64(if(cut = 0, folded, overlay(folded, '', cut, 1)))"),
        )
    )
    # Records with identical names need only the block for the full name.
    is_useful = F.expr("count(*) > 1 OR min(cut) = 0")
    shared_blocks_df = materialise(
        variants_df.groupBy("block")
        .agg(F.sum("count").alias("block_size"), is_useful.alias("is_useful"))
        .filter("block_size > 1 AND is_useful")
    )
    blocks_df = variants_df.join(shared_blocks_df, "block").select(
        "folded", "block", "block_size"
    )
    return lookup_join(names_df, materialise(blocks_df), "folded").drop("folded")


def _get_match_attributes(
    catalog: Catalog, persons_df: DataFrame, candidate_ids_df: DataFrame
) -> DataFrame:
    """Return the normalised name, years and professions of each candidate record."""
    professions_df = (
        catalog["person_profession"]
        .join(candidate_ids_df, "person_id")
        .groupBy("person_id")
        .agg(F.collect_set("profession_id").alias("professions"))
    )
    return (
        persons_df.join(candidate_ids_df, "person_id")
        .join(professions_df, "person_id", "left")
        .select("person_id", "folded", "birth_year", "death_year", "professions")
    )


def _get_weighted_collaborators(
    catalog: Catalog, candidate_ids_df: DataFrame
) -> DataFrame:
    """Return one row per candidate and `collaborator`, with its `weight` and shared `titles`."""
    edges_df = catalog["person_content"].select("person_id", "content_id")

    def compute_decay_weights(key_col: str, cutoff: int, weight_col: str) -> DataFrame:
        weights_df = edges_df.groupBy(key_col).agg(
            (1 - F.count("*") / cutoff).alias(weight_col)
        )
        return weights_df.filter(F.col(weight_col) > 0)

    weighted_edges_df = lookup_join(
        edges_df,
        compute_decay_weights("content_id", CREW_SIZE_CUTOFF, "intimacy"),
        "content_id",
    )
    person_weights_df = compute_decay_weights("person_id", CAREER_SIZE_CUTOFF, "rarity")
    collaborators_df = lookup_join(
        weighted_edges_df, person_weights_df, "person_id", skew_of=edges_df
    ).selectExpr(
        "content_id", "person_id AS collaborator", "intimacy * rarity AS weight"
    )
    candidate_credits_df = materialise(
        lookup_join(edges_df, candidate_ids_df, "person_id")
    )
    return materialise(
        lookup_join(candidate_credits_df, collaborators_df, "content_id")
        .filter("person_id <> collaborator")
        .groupBy("person_id", "collaborator")
        .agg(
            F.max("weight").alias("weight"), F.collect_set("content_id").alias("titles")
        )
    )


def _build_candidate_pairs(
    blocks_df: DataFrame, attributes_df: DataFrame, collaborators_df: DataFrame
) -> DataFrame:
    """Return (`id_a`, `id_b`) pairs with their smallest common `block_size` and `shared_ties`.

    A collaborator counts only if the two records worked with them on different titles, since two
    credits on the same title are not evidence of a duplicate.
    """
    years_df = attributes_df.selectExpr(
        "person_id",
        "explode(map('born', birth_year, 'died', death_year)) AS (event, year)",
    )
    block_years_df = blocks_df.filter(
        F.col("block_size") <= _MAX_YEAR_MATCH_BLOCK_SIZE
    ).join(years_df, "person_id")
    year_pairs_df = _self_join_on_key(
        block_years_df.dropna(), ["block", "event", "year"]
    ).withColumn("tie", F.lit(0.0))
    collaborator_pairs_df = (
        _self_join_on_key(
            blocks_df.join(collaborators_df, "person_id"), ["block", "collaborator"]
        )
        .filter("NOT arrays_overlap(a.titles, b.titles)")
        .withColumn("tie", F.least("a.weight", "b.weight"))
    )
    return (
        year_pairs_df.select("id_a", "id_b", "block", "a.block_size", "tie")
        .union(
            collaborator_pairs_df.select("id_a", "id_b", "block", "a.block_size", "tie")
        )
        .groupBy("id_a", "id_b", "block", "block_size")
        .agg(F.sum(F.col("tie").cast("decimal(9, 6)")).alias("shared_ties"))
        .groupBy("id_a", "id_b")
        .agg(
            F.min("block_size").alias("block_size"),
            F.max("shared_ties").alias("shared_ties"),
        )
    )


def _self_join_on_key(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Self-join on `join_keys`, returning row pairs as structs `a` and `b` where `id_a < id_b`."""
    keyed_df = materialise(
        df.select(*join_keys, F.struct(*df.drop(*join_keys).columns).alias("a"))
    )
    pairs_df = grid_salted_join(
        keyed_df, keyed_df.withColumnRenamed("a", "b"), join_keys
    )
    return pairs_df.selectExpr(
        "*", "a.person_id AS id_a", "b.person_id AS id_b"
    ).filter("id_a < id_b")


def _filter_matching_pairs(pairs_df: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Keep the pairs that score at least `MIN_MATCH_SCORE` and have no conflicting years."""
    pairs_df = materialise(pairs_df)
    records_df = attributes_df.select("person_id", F.struct("*"))
    comparison_df = lookup_join(pairs_df, records_df.toDF("id_a", "a"), "id_a")
    comparison_df = lookup_join(
        comparison_df, records_df.toDF("id_b", "b"), "id_b", skew_of=pairs_df
    )
    has_year_conflict = "a.birth_year <> b.birth_year OR a.death_year <> b.death_year"
    score_expr = " + ".join(MATCH_SCORE_RULES.values())
    return comparison_df.filter(
        f"({has_year_conflict}) IS NOT TRUE AND {score_expr} >= {MIN_MATCH_SCORE}"
    )


def _split_conflicting_clusters(members_df: DataFrame) -> DataFrame:
    """Split clusters with conflicting years, as a record with null years can link distinct people."""
    members_df = materialise(members_df)
    has_year_conflict = (
        "min(birth_year) < max(birth_year) OR min(death_year) < max(death_year)"
    )
    clusters_df = members_df.groupBy("label").agg(
        F.expr(f"({has_year_conflict}) IS TRUE AS is_mixed")
    )
    label_suffix = (
        F.when(~F.col("is_mixed"), "")
        .when(F.isnull("birth_year"), F.format_string("#%d", "person_id"))
        .otherwise(F.concat_ws("-", "birth_year", "death_year"))
    )
    return lookup_join(members_df, clusters_df, "label").withColumn(
        "label", F.concat_ws("/", "label", label_suffix)
    )


def _remap_links(
    catalog: Catalog, table_name: str, id_mapping_df: DataFrame
) -> DataFrame:
    """Remap links to the surviving record and deduplicate, preferring the survivor's own link."""
    table = TABLES[table_name]
    links_df = lookup_join(catalog[table_name], id_mapping_df, "person_id", "left")
    remapped_df = links_df.filter("identity_id IS NOT NULL").withColumns(
        {"former_id": F.col("person_id"), "person_id": F.col("identity_id")}
    )
    deduplicated_df = first_per_key(
        remapped_df, table.key, "(former_id <> person_id, former_id)"
    )
    unchanged_df = links_df.filter("identity_id IS NULL")
    return unchanged_df.select(*table.columns).union(
        deduplicated_df.select(*table.columns)
    )
