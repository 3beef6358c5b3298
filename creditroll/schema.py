"""Schemas for the denormalised feed and the eight tables of the relational catalogue."""

from dataclasses import dataclass, field

# Feed columns in file order, mapped to their CSV header names.
FEED_HEADER = {
    "ordering_x": "ordering_x",
    "title": "title",
    "region": "region",
    "language": "language",
    "types": "types",
    "attributes": "attributes",
    "is_original_title": "isOriginalTitle",
    "tconst": "tconst",
    "title_type": "titleType",
    "primary_title": "primaryTitle",
    "original_title": "originalTitle",
    "runtime_minutes": "runtimeMinutes",
    "genres": "genres",
    "avg_rating": "averageRating",
    "num_votes": "numVotes",
    "directors": "directors",
    "writers": "writers",
    "ordering_y": "ordering_y",
    "nconst": "nconst",
    "category": "category",
    "job": "job",
    "characters": "characters",
    "primary_name": "primaryName",
    "birth_year": "birthYear",
    "death_year": "deathYear",
    "primary_professions": "primaryProfession",
    "known_for_titles": "knownForTitles",
}
FEED_COLUMNS = tuple(FEED_HEADER)

# Raw columns are always read as strings, so one unparseable number cannot corrupt the whole row.
RAW_COLUMNS_SCHEMA = ", ".join(f"{column} string" for column in FEED_COLUMNS)
FEED_SCHEMA = f"line_no bigint, {RAW_COLUMNS_SCHEMA}"
UPDATES_SCHEMA = f"update_id bigint, batch_no int, received_at timestamp, changed_at timestamp, {RAW_COLUMNS_SCHEMA}"
LINES_SCHEMA = "line_id bigint, file_name string, line string"

# Catalogue values used in the jobs' business logic.
MOVIE = "movie"
DIRECTOR = "director"
ACTING_ROLES = ("actor", "actress")
POPULAR_VOTES_THRESHOLD = 50_000


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a catalogue table.

    `key` holds the SQL expressions that form the unique key, `id_column` is the surrogate key
    and `links` maps each foreign key column to the table it references. Only columns listed in
    `optional` are nullable.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    id_column: str | None = None
    links: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


TABLES = {
    "contents": TableSpec(
        columns={
            "content_id": "bigint",
            "tconst": "string",
            "type": "string",
            "primary_title": "string",
            "original_title": "string",
            "runtime_minutes": "int",
            "average_rating": "double",
            "num_votes": "bigint",
        },
        key=("tconst",),
        id_column="content_id",
        optional=("original_title", "runtime_minutes", "average_rating"),
    ),
    "genres": TableSpec(
        columns={"genre_id": "bigint", "name": "string"},
        key=("name",),
        id_column="genre_id",
    ),
    "content_genre": TableSpec(
        columns={"content_id": "bigint", "genre_id": "bigint"},
        key=("content_id", "genre_id"),
        links={"content_id": "contents", "genre_id": "genres"},
    ),
    "titles": TableSpec(
        columns={
            "title_id": "bigint",
            "name": "string",
            "type": "string",
            "region": "string",
            "language": "string",
            "attributes": "string",
            "is_original_title": "boolean",
            "content_id": "bigint",
        },
        key=(
            "content_id",
            "name",
            "coalesce(type, 'None')",
            "coalesce(region, 'None')",
            "coalesce(language, 'None')",
        ),
        id_column="title_id",
        links={"content_id": "contents"},
        optional=("type", "region", "language", "attributes"),
    ),
    "professions": TableSpec(
        columns={"profession_id": "bigint", "name": "string"},
        key=("name",),
        id_column="profession_id",
    ),
    "persons": TableSpec(
        columns={
            "person_id": "bigint",
            "nconst": "string",
            "name": "string",
            "birth_year": "int",
            "death_year": "int",
        },
        key=("nconst",),
        id_column="person_id",
        optional=("birth_year", "death_year"),
    ),
    "person_profession": TableSpec(
        columns={"person_id": "bigint", "profession_id": "bigint"},
        key=("person_id", "profession_id"),
        links={"person_id": "persons", "profession_id": "professions"},
    ),
    "person_content": TableSpec(
        columns={
            "person_id": "bigint",
            "content_id": "bigint",
            "person_profession_id": "bigint",
            "person_job": "string",
            "characters": "array<string>",
            "is_known_for": "boolean",
        },
        key=("person_id", "content_id"),
        links={
            "person_id": "persons",
            "content_id": "contents",
            "person_profession_id": "professions",
        },
        optional=("person_job", "characters"),
    ),
}
