"""Registry of all jobs, grouped by topic.

Each job takes a SparkSession, then paths and options, and returns a DataFrame or StreamingQuery.
"""

from creditroll.graph import communities, components, core, distances, influence
from creditroll.learning import casting, genre_model, rating_model, segments
from creditroll.plans.catalog import (
    changes,
    chunked,
    database,
    exports,
    increments,
    loads,
    maintenance,
    normalise,
)
from creditroll.plans.ingest import csv_files, staging
from creditroll.plans.marts import careers, genre_votes, title_crews, word_index
from creditroll.plans.matching import crews, duplicates, identities, partners
from creditroll.plans.quality import cell_audits, link_audits, profiles, row_audits
from creditroll.plans.reports import genres, markets, people, publishing, rankings
from creditroll.streaming import follow, live_loads, live_marts, monitors

TOPICS = {
    "Folders of CSV files": (
        csv_files.check_csv_folder,
        csv_files.scan_by_position,
        csv_files.scan_by_header,
        csv_files.import_csv_folder,
        loads.load_csv_folder,
        loads.add_csv_folder,
        genre_votes.build_mart_from_csv,
    ),
    "Archived CSV files": (
        csv_files.csv_file_check,
        csv_files.csv_scan_by_position,
        csv_files.csv_scan_by_header,
        loads.csv_to_catalog,
        loads.load_csv_into_catalog,
        genre_votes.csv_to_genre_mart,
    ),
    "Staging the feed": (
        staging.feed_clean,
        staging.feed_rejects,
        staging.feed_arrays,
        staging.feed_prefix,
        staging.sample_whole_titles,
    ),
    "Loading the catalogue": (
        loads.rebuild_catalog,
        loads.load_feed_into_catalog,
        chunked.chunked_catalog_load,
    ),
    "Loading a SQL database": (
        database.load_feed_into_database,
        database.feed_to_database,
        database.mirror_catalog,
    ),
    "Single steps of a load": (
        normalise.normalise_contents,
        normalise.normalise_titles,
        normalise.normalise_persons,
        normalise.normalise_person_content,
        normalise.normalise_content_genre,
        normalise.normalise_person_profession,
        increments.extend_dimensions,
        increments.assign_person_ids,
        increments.lookup_stored_ids,
        increments.resolve_credit_ids,
        increments.insert_absent_contents,
        increments.insert_absent_titles,
    ),
    "Changes, exports and upkeep": (
        changes.upsert_title_ratings,
        changes.rating_history,
        changes.feed_catalog_diff,
        exports.export_wide_feed,
        exports.export_title_documents,
        maintenance.import_catalog,
        maintenance.prune_orphaned_links,
        maintenance.compact_tables,
    ),
    "Datamarts": (
        genre_votes.most_popular_genres_by_votes,
        genre_votes.rank_genre_mart,
        genre_votes.genre_title_votes,
        genre_votes.refresh_genre_mart,
        genre_votes.reconcile_genre_votes,
        careers.person_career_summary,
        title_crews.complete_title_crews,
        word_index.title_word_index,
        word_index.search_titles,
    ),
    "Rankings": (
        publishing.feed_to_rankings,
        rankings.top_worst_actors,
        rankings.top_directors_by_movies,
        rankings.most_popular_genres,
        rankings.movies_top250,
        rankings.weighted_top250,
        rankings.top_movies_per_genre,
        rankings.worst_actors_per_genre,
        publishing.ranking_name_maps,
        publishing.genre_name_maps,
    ),
    "Reports": (
        genres.genre_type_cube,
        genres.genre_pair_affinity,
        markets.regional_title_coverage,
        people.profession_role_matrix,
        people.recurring_characters,
    ),
    "Audits and profiles": (
        cell_audits.audit_not_null,
        cell_audits.audit_length,
        cell_audits.audit_cast,
        cell_audits.character_list_disagreements,
        row_audits.audit_unique,
        row_audits.audit_conflicting_cells,
        row_audits.audit_lost_roles,
        row_audits.audit_incomplete_titles,
        link_audits.audit_orphans,
        link_audits.audit_list_references,
        link_audits.audit_catalog_constraints,
        profiles.approx_feed_profile,
        profiles.approx_people_per_genre,
        profiles.approx_vote_quantiles,
        profiles.approx_heavy_keys,
    ),
    "Pairs and duplicates": (
        partners.director_actor_pairs,
        partners.frequent_collaborators,
        crews.similar_titles_by_crew,
        duplicates.near_duplicate_titles,
        duplicates.duplicate_person_candidates,
        identities.resolve_person_identities,
    ),
    "The network of credits": (
        components.collaboration_components,
        distances.degrees_of_separation,
        influence.credit_graph_influence,
        core.credit_core,
        communities.collaboration_communities,
    ),
    "Models": (
        rating_model.predict_title_rating,
        genre_model.predict_title_genre,
        segments.cluster_persons_by_genre,
        casting.recommend_cast,
        casting.evaluate_cast_recommendations,
    ),
    "Streams on a landing folder": (
        follow.follow_catalog_load,
        follow.follow_csv_files,
        follow.follow_genre_votes,
        follow.follow_top250,
        follow.follow_hourly_stats,
        follow.follow_vote_alerts,
    ),
    "Streams replayed from the archive": (
        live_loads.stream_catalog_load,
        live_loads.stream_csv_ingest,
        live_marts.stream_genre_votes_mart,
        live_marts.stream_movies_top250,
        monitors.stream_hourly_load_stats,
        monitors.stream_vote_threshold_alerts,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
