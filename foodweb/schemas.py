"""Declared schemas of the input tables. Every read names its schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_D = T.DoubleType()
_L = T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


INTERACTION_RECORDS = _struct(
    ("record_id", _L),
    ("dataset_id", _S),
    ("source_id", _S),
    ("source_name", _S),
    ("source_body_part", _S),
    ("interaction_type", _S),
    ("interaction_type_id", _S),
    ("target_id", _S),
    ("target_name", _S),
    ("target_life_stage", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("depth_m", _D),
    ("locality", _S),
    ("event_time", _TS),
    ("reference_citation", _S),
    ("reference_doi", _S),
    ("source_occurrence_id", _S),
    ("last_seen_at", _TS),
)

TAXON_LINKS = _struct(
    ("provided_id", _S),
    ("provided_name", _S),
    ("resolved_id", _S),
    ("link_source", _S),
    ("linked_at", _TS),
)

TAXON_CACHE = _struct(
    ("id", _S),
    ("name", _S),
    ("rank", _S),
    ("path_ids", _S),
    ("path_names", _S),
    ("path_ranks", _S),
    ("common_names", _S),
    ("external_url", _S),
)

DATASETS = _struct(
    ("dataset_id", _S),
    ("namespace", _S),
    ("title", _S),
    ("citation", _S),
    ("archive_url", _S),
    ("doi", _S),
    ("format", _S),
    ("first_seen_at", _TS),
    ("last_seen_at", _TS),
    ("declared_records", _L),
)

NAME_CORRECTIONS = _struct(("name", _S), ("corrected_name", _S))

NAME_STOPWORDS = _struct(("word", _S))
RECORD_ARRIVALS = _struct(("arrival_no", _L), ("record_id", _L), ("dataset_id", _S), ("last_seen_at", _TS), ("arrived_at", _TS))

TABLES = {
    "interaction_records": INTERACTION_RECORDS,
    "taxon_links": TAXON_LINKS,
    "taxon_cache": TAXON_CACHE,
    "datasets": DATASETS,
    "name_corrections": NAME_CORRECTIONS,
    "name_stopwords": NAME_STOPWORDS,
    "record_arrivals": RECORD_ARRIVALS,
}

# The five term fields of an interaction, in export order.
INTERACTION_FIELDS = ("source_id", "source_name", "interaction_type", "target_id", "target_name")
EDGE_FIELDS = ("pred_id", "pred_name", "prey_id", "prey_name")
PAIR_RANK_FIELDS = ("pred_id", "pred_name", "prey_id", "prey_name", "rank_id", "rank_name")
