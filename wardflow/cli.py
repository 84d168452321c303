"""Command-line interface. Each command runs one job on a data root and shows the first result rows."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardflow.bronze.extracts import ingest_dataset
from wardflow.fhir.publish import ResourceStore
from wardflow.fhir.records import publish_records
from wardflow.fhir.searches import DEFAULT_PAGES, harvest_searches
from wardflow.gold.patients import (
    SUMMARY_TABLE,
    list_patients,
    read_patient,
    read_timeline,
)
from wardflow.gold.readmission import FEATURE_TABLE
from wardflow.model.backtest import run_backtest
from wardflow.model.scoring import process_scoring_requests, score_discharges
from wardflow.model.splits import SEED
from wardflow.model.store import read_model_report
from wardflow.model.training import train_model
from wardflow.plans.answering import (
    INDEXES,
    answer_questions,
    answer_assistant_requests,
    retrieve_documents,
    load_index,
)
from wardflow.plans.clinical import run_clinical_features
from wardflow.plans.indexing import (
    evaluate_index,
    build_lexical_index,
    index_with_encoder,
    index_with_vectors,
)
from wardflow.plans.medallion import run_medallion
from wardflow.plans.monitoring import run_monitoring
from wardflow.plans.operations import summarise_operations
from wardflow.quality.gate import read_published_table
from wardflow.quality.keys import read_latest_results
from wardflow.retrieval.encoders import DEFAULT_ENCODER, get_encoder
from wardflow.session import build_session
from wardflow.sources.messages import read_file_messages, read_kafka_messages
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.sources.schemas import TABLE_SCHEMAS
from wardflow.storage.audit import read_runs
from wardflow.storage.lake import Lake
from wardflow.streaming.consumer import EventConsumer

_ARGUMENTS = {
    "root": {"help": "the data root, a folder that all executors can reach"},
    "dataset": {"help": "the name of a registered dataset"},
    "subject": {"type": int, "help": "a patient's id"},
    "scores": {"help": "Parquet table of issued risk scores"},
    "questions": {"help": "Parquet table of questions"},
    "responses": {"help": "Parquet table of landed FHIR responses"},
    "source": {"help": "a folder of JSON messages, or the Kafka servers"},
    "--rows": {"type": int, "default": 20, "help": "how many result rows to show"},
    "--registry": {
        "type": Registry.from_file,
        "default": HOSPITAL_REGISTRY,
        "help": "a YAML or JSON registry",
    },
    "--sequenced": {
        "action": "store_true",
        "help": "the files also have src_seq and ingested_at",
    },
    "--subject": {"type": int, "help": "show only this patient"},
    "--seed": {"type": int, "default": SEED, "help": "the seed of the patient split"},
    "--requests": {"help": "Parquet table of scoring requests"},
    "--index": {"choices": INDEXES, "default": "lexical", "help": "the kind of index"},
    "--encoder": {
        "type": get_encoder,
        "default": DEFAULT_ENCODER,
        "help": "for a semantic index",
    },
    "--vectors": {
        "help": "for a dense index, the Parquet table of delivered embeddings"
    },
    "--questions": {
        "help": "for a dense index, the Parquet table of questions with their embeddings"
    },
    "--k": {
        "type": int,
        "nargs": "+",
        "default": [1, 5, 10, 20],
        "help": "the numbers of hits to judge",
    },
    "--assistant": {
        "action": "store_true",
        "help": "add the summary of the patient who is asked about",
    },
    "--topics": {"nargs": "+", "help": "the Kafka topics to read"},
    "--pages": {
        "type": int,
        "default": DEFAULT_PAGES,
        "help": "the most pages to visit per search",
    },
}


def _ingest(lake: Lake, options: Namespace) -> DataFrame:
    """Load a registered dataset from the raw folder into Bronze, with inferred types."""
    return ingest_dataset(lake, options.dataset, options.registry).groupBy().count()


def _batch(lake: Lake, options: Namespace) -> DataFrame:
    """Rebuild Bronze, Silver, quarantine and Gold from the raw patient and admission files."""
    return run_medallion(lake, options.registry, options.sequenced)


def _features(lake: Lake, options: Namespace) -> DataFrame:
    """Rebuild the diagnosis, lab and medication features from their raw files."""
    return run_clinical_features(lake, options.registry)


def _patients(lake: Lake, options: Namespace) -> DataFrame:
    """Show the first page of patients, or one patient's summary."""
    if options.subject is None:
        return list_patients(read_published_table(lake, SUMMARY_TABLE), options.rows)
    return read_patient(lake, options.subject)


def _timeline(lake: Lake, options: Namespace) -> DataFrame:
    """Show one patient's admissions in chronological order."""
    return read_timeline(lake, options.subject)


def _train(lake: Lake, options: Namespace) -> DataFrame:
    """Train, test and save the readmission model on the Gold features."""
    train_model(lake, options.seed)
    return read_model_report(lake)


def _backtest(lake: Lake, options: Namespace) -> DataFrame:
    """Backtest the model by year, training on prior years and testing on that year's new patients."""
    return run_backtest(lake, read_published_table(lake, FEATURE_TABLE)).sort(
        "test_year"
    )


def _score(lake: Lake, options: Namespace) -> DataFrame:
    """Score requests with the saved model, or every discharge if none are given."""
    if options.requests:
        return process_scoring_requests(
            lake, _read_parquet(lake, "scoring_requests", options.requests)
        )
    return score_discharges(lake, read_published_table(lake, FEATURE_TABLE))


def _monitor(lake: Lake, options: Namespace) -> DataFrame:
    """Evaluate issued risk scores against observed outcomes."""
    return run_monitoring(lake, _read_parquet(lake, "risk_scores", options.scores))


def _index(lake: Lake, options: Namespace) -> DataFrame:
    """Build, store and evaluate a search index over the Silver admissions."""
    admissions = read_published_table(lake, "silver/admissions")
    if options.index == "lexical":
        return build_lexical_index(lake, admissions)
    if options.index == "semantic":
        return index_with_encoder(lake, admissions, options.encoder)
    if not (options.vectors and options.questions):
        raise SystemExit("A dense index needs --vectors and --questions")
    vectors = _read_parquet(lake, "admission_vectors", options.vectors)
    return index_with_vectors(
        lake,
        admissions,
        vectors,
        _read_parquet(lake, "search_requests", options.questions),
    )


def _evaluate(lake: Lake, options: Namespace) -> DataFrame:
    """Evaluate how well a stored index retrieves admissions by type at each cutoff k."""
    requests = options.questions and _read_parquet(
        lake, "search_requests", options.questions
    )
    return evaluate_index(lake, options.index, options.k, requests).sort("k")


def _search(lake: Lake, options: Namespace) -> DataFrame:
    """Retrieve the top-ranked documents for a batch of questions from a stored index."""
    return retrieve_documents(
        lake,
        load_index(lake, options.index),
        _read_parquet(lake, "search_requests", options.questions),
    )


def _answer(lake: Lake, options: Namespace) -> DataFrame:
    """Answer a batch of questions from a stored index, with citations."""
    job = answer_assistant_requests if options.assistant else answer_questions
    return job(
        lake,
        load_index(lake, options.index),
        _read_parquet(lake, "search_requests", options.questions),
    )


def _consume(lake: Lake, options: Namespace) -> DataFrame:
    """Process the event messages that have arrived since the last run."""
    if options.topics:
        messages = read_kafka_messages(lake.spark, options.source, options.topics)
    else:
        messages = read_file_messages(lake.spark, options.source)
    consumer = EventConsumer(lake)
    consumer.start(messages).awaitTermination()
    if consumer.ledger.is_new:
        raise SystemExit("No messages have arrived yet")
    return consumer.ledger.read().groupBy("outcome").count()


def _harvest(lake: Lake, options: Namespace) -> DataFrame:
    """Extract resources from landed FHIR search responses."""
    return harvest_searches(
        lake, _read_parquet(lake, "fhir_responses", options.responses), options.pages
    )


def _resources(lake: Lake, options: Namespace) -> DataFrame:
    """Merge landed FHIR resources into typed tables, and summarise each patient."""
    store = ResourceStore(lake)
    store.load(_read_parquet(lake, "fhir_responses", options.responses))
    return publish_records(lake, store.resources.read())


def _summary(lake: Lake, options: Namespace) -> DataFrame:
    """Combine the latest batch, model and index reports into one record."""
    return summarise_operations(lake, options.index)


def _quality(lake: Lake, options: Namespace) -> DataFrame:
    """List the latest result of every data-quality rule."""
    return read_latest_results(lake)


def _runs(lake: Lake, options: Namespace) -> DataFrame:
    """List the logged job runs, newest first."""
    return read_runs(lake).sort("started_at", ascending=False)


def _read_parquet(lake: Lake, table: str, path: str) -> DataFrame:
    return lake.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


_COMMANDS: dict[str, tuple[Callable[[Lake, Namespace], DataFrame], list[str]]] = {
    "ingest": (_ingest, ["dataset", "--registry"]),
    "batch": (_batch, ["--registry", "--sequenced"]),
    "features": (_features, ["--registry"]),
    "patients": (_patients, ["--subject"]),
    "timeline": (_timeline, ["subject"]),
    "train": (_train, ["--seed"]),
    "backtest": (_backtest, []),
    "score": (_score, ["--requests"]),
    "monitor": (_monitor, ["scores"]),
    "index": (_index, ["--index", "--encoder", "--vectors", "--questions"]),
    "evaluate": (_evaluate, ["--index", "--k", "--questions"]),
    "search": (_search, ["questions", "--index"]),
    "answer": (_answer, ["questions", "--index", "--assistant"]),
    "consume": (_consume, ["source", "--topics"]),
    "harvest": (_harvest, ["responses", "--pages"]),
    "resources": (_resources, ["responses"]),
    "summary": (_summary, ["--index"]),
    "quality": (_quality, []),
    "runs": (_runs, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, command_arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in ("root", *command_arguments, "--rows"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)
    try:
        result = options.job(Lake(build_session(), options.root), options)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    result.show(options.rows, truncate=80)
