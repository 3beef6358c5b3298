"""Command-line entry point for the corpus jobs."""

from creditroll import cli
from creditroll.llm.bpe import bpe_round_trip
from creditroll.llm.line_dedup import deduplicated_lines
from creditroll.llm.main_text import page_main_text
from creditroll.llm.near_dedup import near_duplicate_classes
from creditroll.llm.packing import packed_sequences
from creditroll.llm.pii import pii_spans
from creditroll.llm.quality import quality_verdicts
from creditroll.llm.records import token_records
from creditroll.llm.toxicity import toxicity_scores
from creditroll.llm.winnowing import document_fingerprints

TOPICS = {
    "Extracting and filtering": (
        page_main_text,
        quality_verdicts,
        toxicity_scores,
        pii_spans,
    ),
    "Finding copies": (
        deduplicated_lines,
        near_duplicate_classes,
        document_fingerprints,
    ),
    "Tokens": (bpe_round_trip, token_records, packed_sequences),
}

if __name__ == "__main__":
    cli.main(topics=TOPICS)
