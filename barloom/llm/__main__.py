"""Run a corpus job from the command line: `python -m barloom.llm JOB DATA_DIR`."""

from barloom.__main__ import main
from barloom.llm import jobs

JOBS = (
    jobs.language_model_scores,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.text_duplicates,
    jobs.embedding_duplicates,
    jobs.fingerprint_neighbours,
    jobs.repeated_passages,
    jobs.periodic_runs,
    jobs.secret_spans,
    jobs.license_labels,
    jobs.well_formed_conversations,
    jobs.sentencepiece_ids,
    jobs.packing_plan,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
