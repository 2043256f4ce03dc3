"""Command-line entry points for the whole jobs.

    python -m caselens.plans.cli word-ranks --corpus C --words W --output O
    python -m caselens.plans.cli train --corpus C --output O [--rate R --l2 L --tolerance T --max-iter N]
    python -m caselens.plans.cli evaluate --weights M --test-corpus C --output O
    python -m caselens.plans.cli evaluate-reports --reports R --train-corpus C --test-corpus D --output O
    python -m caselens.plans.cli fit --corpus C --output O [--l2 L]
    python -m caselens.plans.cli find-cases --corpus C --weights M --output O [--threshold T --on-malformed error]
    python -m caselens.plans.cli train-evaluate --train-corpus C --test-corpus D --output O

Corpora, word lists, reports and weight tables are Parquet tables with the
schemas in ``caselens.sources.corpus``; with ``--format text`` corpora and word
lists are plain text files (one line per document or word), and with
``--reports-format text`` saved reports are the text files earlier runs wrote.
Run under ``spark-submit`` on a cluster; the master and resources come from the
submit command. Running ``train`` again with the same output folder resumes from
the last saved iteration.
"""

from __future__ import annotations

import argparse

from caselens.operators.scoring import DEFAULT_THRESHOLD
from caselens.operators.training import TrainSettings
from caselens.plans import fitting, jobs
from caselens.session import build_session


def _settings(args: argparse.Namespace) -> TrainSettings:
    return TrainSettings(learning_rate=args.rate, l2=args.l2, tolerance=args.tolerance,
                         max_iter=args.max_iter)


def _add_training(p: argparse.ArgumentParser) -> None:
    defaults = TrainSettings()
    p.add_argument("--rate", type=float, default=defaults.learning_rate)
    p.add_argument("--l2", type=float, default=defaults.l2)
    p.add_argument("--tolerance", type=float, default=defaults.tolerance)
    p.add_argument("--max-iter", type=int, default=defaults.max_iter)
    p.add_argument("--dictionary-size", type=int, default=20_000)


def _add_format(p: argparse.ArgumentParser) -> None:
    p.add_argument("--format", choices=["parquet", "text"], default="parquet",
                   help="storage of corpora and word lists")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="caselens", description=__doc__,
                                  formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = top.add_subparsers(dest="command", required=True)

    p = sub.add_parser("word-ranks", help="dictionary rank of each requested word, as one CSV")
    p.add_argument("--corpus", required=True)
    p.add_argument("--words", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--dictionary-size", type=int, default=20_000)
    _add_format(p)

    p = sub.add_parser("train", help="train a model; writes model, settings, history, top words")
    p.add_argument("--corpus", required=True)
    p.add_argument("--output", required=True)
    _add_training(p)
    _add_format(p)

    p = sub.add_parser("evaluate", help="score a test corpus with saved weight tables")
    p.add_argument("--weights", required=True)
    p.add_argument("--test-corpus", required=True)
    p.add_argument("--output", required=True)
    _add_format(p)

    p = sub.add_parser("evaluate-reports", help="score a test corpus with weights from text reports")
    p.add_argument("--reports", required=True)
    p.add_argument("--train-corpus", required=True)
    p.add_argument("--test-corpus", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--reports-format", choices=["parquet", "text"], default="parquet")
    _add_format(p)

    p = sub.add_parser("fit", help="fit a model to the exact minimum of its cost")
    p.add_argument("--corpus", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--l2", type=float, default=fitting.L2)
    p.add_argument("--dictionary-size", type=int, default=20_000)
    _add_format(p)

    p = sub.add_parser("find-cases", help="list the documents that saved models take for court cases")
    p.add_argument("--corpus", required=True)
    p.add_argument("--weights", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    p.add_argument("--on-malformed", choices=["quarantine", "error"], default="quarantine")
    _add_format(p)

    p = sub.add_parser("train-evaluate", help="train, then evaluate on a test corpus")
    p.add_argument("--train-corpus", required=True)
    p.add_argument("--test-corpus", required=True)
    p.add_argument("--output", required=True)
    _add_training(p)
    _add_format(p)
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"caselens-{args.command}")
    if args.command == "word-ranks":
        result = jobs.word_rank_report(spark, args.corpus, args.words, args.output, args.dictionary_size,
                                       corpus_format=args.format, words_format=args.format)
    elif args.command == "train":
        result = jobs.train_classifier(spark, args.corpus, args.output, _settings(args),
                                       args.dictionary_size, corpus_format=args.format)
    elif args.command == "evaluate":
        result = jobs.evaluate_weight_table(spark, args.weights, args.test_corpus, args.output,
                                            corpus_format=args.format)
    elif args.command == "fit":
        result = fitting.train_to_minimum(spark, args.corpus, args.output, args.l2, args.dictionary_size, args.format)
    elif args.command == "find-cases":
        result = jobs.find_court_cases(spark, args.corpus, args.weights, args.output, args.threshold, args.on_malformed,
                                       args.format)
    elif args.command == "evaluate-reports":
        result = jobs.evaluate_report_model(spark, args.reports, args.train_corpus,
                                            args.test_corpus, args.output, corpus_format=args.format,
                                            reports_format=args.reports_format)
    else:
        result = jobs.train_and_evaluate(spark, args.train_corpus, args.test_corpus, args.output,
                                         _settings(args), args.dictionary_size,
                                         corpus_format=args.format)
    result.show(20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
