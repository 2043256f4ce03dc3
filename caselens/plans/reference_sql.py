"""Reference SQL (DuckDB dialect) stating what catalogue queries return.

Each constant is a complete query over the input tables registered as views
under their own names (train_lines, test_lines, feed_lines, probe_words,
model_reports, cost_logs, model_weights). They are written independently of
the Spark operators and serve as executable specifications in tests: running
the same question through a second engine catches mistakes in either.
Queries whose answer is an estimate, or that depend on iterative training,
have no entry.
"""

from __future__ import annotations


def _parsed(table: str, name: str = "parsed") -> str:
    """CTE: lines of ``table`` that pass the filter and parse, as (line_id, doc_id, text)."""
    return f"""{name} AS (
  SELECT line_id,
         substr(value, strpos(value, 'id="') + 4,
                greatest(strpos(value, '" url=') - (strpos(value, 'id="') + 4), 0)) AS doc_id,
         substr(value, strpos(value, '">') + 2,
                greatest(length(value) - (strpos(value, '">') + 2) + 1 - 6, 0)) AS text
  FROM {table}
  WHERE contains(value, 'id') AND contains(value, 'url=')
    AND contains(value, 'id="') AND contains(value, '" url=') AND contains(value, '">')
)"""


def _tokens(source: str, name: str) -> str:
    """CTE: one row per token occurrence of ``source`` as (doc_id, word)."""
    return f"""{name} AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), '[a-z]+')) AS word
  FROM {source}
)"""


_VOCAB = """counts AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS pos, n
  FROM counts QUALIFY row_number() OVER (ORDER BY n DESC, word) <= 20000
)"""

TRAIN_DICTIONARY = f"""{_parsed('train_lines')},
{_tokens('parsed', 'postings')},
{_VOCAB}"""

_MODEL = """weights AS (SELECT DISTINCT model, pos, word, weight FROM model_weights)"""

_TEST_SCORES = f"""{_parsed('test_lines', 'tparsed')},
{_tokens('tparsed', 'tpostings')},
{_MODEL},
docwords AS (SELECT DISTINCT doc_id, word FROM tpostings),
scores AS (
  SELECT w.model, d.doc_id, sum(w.weight) AS margin
  FROM docwords d JOIN weights w ON d.word = w.word
  GROUP BY w.model, d.doc_id
),
preds AS (
  SELECT model, doc_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
         CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label,
         CAST(1.0 / (1.0 + exp(-margin)) >= 0.3 AS INTEGER) AS prediction
  FROM scores
),
conf AS (
  SELECT m.model,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM (SELECT DISTINCT model FROM weights) m LEFT JOIN preds p ON m.model = p.model
  GROUP BY m.model
)"""

_TRAIN_MARGINS = f"""{_parsed('train_lines')},
{_tokens('parsed', 'postings')},
{_MODEL},
docwords AS (SELECT DISTINCT doc_id, word FROM postings),
feats AS (SELECT w.model, d.doc_id, w.pos, w.weight FROM docwords d JOIN weights w ON d.word = w.word),
margins AS (
  SELECT model, doc_id, sum(weight) AS z, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS y
  FROM feats GROUP BY model, doc_id
)"""

_FEED_KEPT = """kept AS (
  SELECT msg_id, sent_at, received_at, value FROM feed_lines
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
)"""

CORPUS_SCAN = "SELECT line_id, file, value FROM train_lines"

VALID_LINES = """SELECT line_id, value FROM train_lines
WHERE contains(value, 'id') AND contains(value, 'url=')"""

PARSE_DOCUMENTS = f"WITH {_parsed('train_lines')} SELECT line_id, doc_id, text FROM parsed"

MALFORMED_LINES = """SELECT line_id, value FROM train_lines
WHERE contains(value, 'id') AND contains(value, 'url=')
  AND NOT (contains(value, 'id="') AND contains(value, '" url=') AND contains(value, '">'))"""

TOKENIZE = f"""WITH {_parsed('train_lines')}
SELECT line_id, doc_id,
       regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), '[a-z]+') AS tokens
FROM parsed"""

TOKEN_POSTINGS = f"""WITH {_parsed('train_lines')}, {_tokens('parsed', 'postings')}
SELECT doc_id, word FROM postings"""

PREFIX_LABEL = f"""WITH {_parsed('train_lines')}
SELECT DISTINCT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label FROM parsed"""

WORD_COUNTS = f"""WITH {_parsed('train_lines')}, {_tokens('parsed', 'postings')}
SELECT word, count(*) AS n FROM postings GROUP BY word"""

TOP_WORDS = f"WITH {TRAIN_DICTIONARY} SELECT word, n FROM vocab"

VOCABULARY = f"WITH {TRAIN_DICTIONARY} SELECT word, pos, n FROM vocab"

VOCAB_FILTER = f"""WITH {TRAIN_DICTIONARY}
SELECT word, pos FROM vocab WHERE word IN (SELECT word FROM probe_words WHERE word IS NOT NULL)"""

WORD_POSITIONS = f"""WITH {TRAIN_DICTIONARY}
SELECT p.word, CAST(coalesce(v.pos, -1) AS INTEGER) AS pos
FROM (SELECT DISTINCT word FROM probe_words WHERE word IS NOT NULL) p
LEFT JOIN vocab v ON p.word = v.word"""

ENCODE_TOKENS = f"""WITH {TRAIN_DICTIONARY}
SELECT p.doc_id, v.pos FROM postings p JOIN vocab v ON p.word = v.word"""

DOC_POSITIONS = f"""WITH {TRAIN_DICTIONARY}
SELECT p.doc_id, list(v.pos ORDER BY v.pos) AS positions
FROM postings p JOIN vocab v ON p.word = v.word GROUP BY p.doc_id"""

TERM_FREQUENCY = f"""WITH {TRAIN_DICTIONARY},
c AS (SELECT p.doc_id, v.pos, count(*) AS n FROM postings p JOIN vocab v ON p.word = v.word
      GROUP BY p.doc_id, v.pos)
SELECT doc_id, pos, n, n / sum(n) OVER (PARTITION BY doc_id) AS tf FROM c"""

BINARY_FEATURES = f"""WITH {TRAIN_DICTIONARY}
SELECT p.doc_id, list(DISTINCT v.pos ORDER BY v.pos) AS idx
FROM postings p JOIN vocab v ON p.word = v.word GROUP BY p.doc_id"""

LABELED_FEATURES = f"""WITH {TRAIN_DICTIONARY}
SELECT p.doc_id, CAST(starts_with(p.doc_id, 'AU') AS INTEGER) AS label,
       list(DISTINCT v.pos ORDER BY v.pos) AS idx
FROM postings p JOIN vocab v ON p.word = v.word GROUP BY p.doc_id"""

_REPORT_LINES = """rl AS (SELECT DISTINCT run, line_no, value FROM model_reports)"""

MODEL_IMPORT = f"""WITH {_REPORT_LINES},
items AS (
  SELECT run, unnest(string_split(trim(value, '[] '), ',')) AS item,
         generate_subscripts(string_split(trim(value, '[] '), ','), 1) - 1 AS pos
  FROM rl WHERE starts_with(value, '[')
)
SELECT run, CAST(pos AS INTEGER) AS pos, CAST(trim(item) AS DOUBLE) AS weight FROM items"""

REPORT_SUMMARY = f"""WITH {_REPORT_LINES}
SELECT run,
       max(CASE WHEN starts_with(value, '(''Final Cost:''')
                THEN CAST(trim(regexp_extract(value, '^\\(''Final Cost:'',\\s*(.*?)\\)\\s*$', 1)) AS DOUBLE) END) AS final_cost,
       CAST(max(CASE WHEN starts_with(value, '[') THEN len(string_split(trim(value, '[] '), ',')) END) AS INTEGER) AS weights
FROM rl GROUP BY run"""

LOSS_CURVE = """WITH cl AS (SELECT DISTINCT run, line_no, value FROM cost_logs)
SELECT run, CAST(row_number() OVER (PARTITION BY run ORDER BY line_no) - 1 AS INTEGER) AS iteration,
       CAST(trim(value) AS DOUBLE) AS cost
FROM cl WHERE trim(value, ' ') <> ''"""

COST_RUN_SUMMARY = f"""WITH curve AS ({LOSS_CURVE}),
lagged AS (SELECT *, lag(cost) OVER (PARTITION BY run ORDER BY iteration) AS prev FROM curve)
SELECT run, CAST(count(*) AS INTEGER) AS iterations, arg_min(cost, iteration) AS first_cost,
       arg_max(cost, iteration) AS last_cost, min(cost) AS min_cost,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND cost > prev) AS INTEGER) AS rises
FROM lagged GROUP BY run"""

HISTORY_EXPORT = LOSS_CURVE

SCORE_DOCUMENTS = f"WITH {_TEST_SCORES} SELECT model, doc_id, margin, probability FROM preds"

CLASSIFY = f"WITH {_TEST_SCORES} SELECT model, doc_id, label, prediction FROM preds"

CONFUSION_MATRIX = f"WITH {_TEST_SCORES} SELECT model, tp, fp, fn, tn FROM conf"

PRECISION_RECALL = f"""WITH {_TEST_SCORES}
SELECT model,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM conf"""

F1_SCORE = f"""WITH {_TEST_SCORES},
f AS (SELECT model, CASE WHEN tp + fp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM conf)
SELECT model, f1, round(CAST(100 * f1 AS DECIMAL(18, 6)), 2)::DOUBLE AS f1_percent FROM f"""

EVALUATE_WEIGHT_TABLE = f"""WITH {_TEST_SCORES}
SELECT model, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       round(CAST(CASE WHEN tp + fp > 0 THEN 200.0 * tp / (2 * tp + fp + fn) END AS DECIMAL(18, 6)), 2)::DOUBLE AS f1_percent
FROM conf"""

THRESHOLD_SWEEP = f"""WITH {_TEST_SCORES},
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS threshold),
c AS (
  SELECT m.model, t.threshold,
         CAST(count(*) FILTER (WHERE p.label = 1 AND p.probability >= t.threshold) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE p.label = 0 AND p.probability >= t.threshold) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE p.label = 1 AND p.probability < t.threshold) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE p.label = 0 AND p.probability < t.threshold) AS BIGINT) AS tn
  FROM (SELECT DISTINCT model FROM weights) m CROSS JOIN t LEFT JOIN preds p ON m.model = p.model
  GROUP BY m.model, t.threshold
)
SELECT model, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c"""

MISCLASSIFIED_DOCUMENTS = f"""WITH {_TEST_SCORES}
SELECT model, doc_id, label, probability, CASE WHEN label = 0 THEN 'FP' ELSE 'FN' END AS outcome
FROM preds WHERE prediction <> label"""

TOP_TERMS = f"""WITH {_MODEL}
SELECT model, CAST(r AS INTEGER) AS rank, word, weight, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY weight DESC, pos) AS r FROM weights)
WHERE r <= 5"""

BOTTOM_TERMS = f"""WITH {_MODEL}
SELECT model, CAST(r AS INTEGER) AS rank, word, weight, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY weight ASC, pos) AS r FROM weights)
WHERE r <= 5"""

LOG_LOSS = f"""WITH {_TRAIN_MARGINS},
nll AS (SELECT model, sum(greatest(z, 0) + ln(1 + exp(-abs(z))) - y * z) AS nll FROM margins GROUP BY model),
pen AS (SELECT model, 10 * sum(weight * weight) AS penalty FROM weights GROUP BY model)
SELECT p.model, coalesce(n.nll, 0) AS nll, p.penalty, coalesce(n.nll, 0) + p.penalty AS cost
FROM pen p LEFT JOIN nll n ON p.model = n.model"""

LOSS_GRADIENT = f"""WITH {_TRAIN_MARGINS},
g AS (
  SELECT f.model, f.pos, sum(1.0 / (1.0 + exp(-m.z)) - m.y) AS g
  FROM feats f JOIN margins m ON f.model = m.model AND f.doc_id = m.doc_id
  GROUP BY f.model, f.pos
)
SELECT w.model, w.pos, coalesce(g.g, 0) + 20 * w.weight AS gradient
FROM weights w LEFT JOIN g ON w.model = g.model AND w.pos = g.pos"""

GRADIENT_STEP = f"""WITH grad AS ({LOSS_GRADIENT}), {_MODEL}
SELECT w.model, w.pos, w.word, w.weight - 1e-7 * g.gradient AS weight
FROM weights w JOIN grad g ON w.model = g.model AND w.pos = g.pos"""

MODEL_EXPORT = "SELECT DISTINCT model, pos, word, weight FROM model_weights"

CORPUS_QUALITY_REPORT = """WITH c AS (
  SELECT CASE
    WHEN value IS NULL OR NOT (contains(value, 'id') AND contains(value, 'url=')) THEN 'filtered'
    WHEN NOT (contains(value, 'id="') AND contains(value, '" url=') AND contains(value, '">')) THEN 'malformed'
    WHEN len(regexp_extract_all(substr(value, strpos(value, '">') + 2,
             greatest(length(value) - (strpos(value, '">') + 2) + 1 - 6, 0)), '[A-Za-z]+')) = 0 THEN 'no_tokens'
    ELSE 'document' END AS line_class
  FROM train_lines)
SELECT k.line_class, CAST(count(c.line_class) AS BIGINT) AS lines
FROM (SELECT unnest(['filtered', 'malformed', 'no_tokens', 'document']) AS line_class) k
LEFT JOIN c ON k.line_class = c.line_class GROUP BY k.line_class"""

DUPLICATE_LINES = """SELECT value, count(*) AS copies FROM train_lines GROUP BY value HAVING count(*) > 1"""

MERGED_DOCUMENTS = f"""WITH {_parsed('train_lines')}
SELECT doc_id, count(*) AS lines FROM parsed GROUP BY doc_id HAVING count(*) > 1"""

DOCUMENT_LENGTHS = f"""WITH {TRAIN_DICTIONARY},
t AS (SELECT doc_id, sum(len(regexp_extract_all(text, '[A-Za-z]+'))) AS tokens FROM parsed GROUP BY doc_id),
k AS (SELECT p.doc_id, count(*) AS known_tokens, count(DISTINCT v.pos) AS distinct_known
      FROM postings p JOIN vocab v ON p.word = v.word GROUP BY p.doc_id)
SELECT t.doc_id, CAST(t.tokens AS BIGINT) AS tokens, CAST(coalesce(k.known_tokens, 0) AS BIGINT) AS known_tokens,
       CAST(coalesce(k.distinct_known, 0) AS INTEGER) AS distinct_known
FROM t LEFT JOIN k ON t.doc_id = k.doc_id"""

LABEL_BALANCE = f"""WITH {_parsed('train_lines', 'a')}, {_parsed('test_lines', 'b')},
docs AS (SELECT DISTINCT 'train' AS corpus, doc_id FROM a UNION ALL SELECT DISTINCT 'test', doc_id FROM b),
frame AS (SELECT * FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) f(corpus, label))
SELECT f.corpus, f.label, CAST(count(d.doc_id) AS BIGINT) AS documents
FROM frame f LEFT JOIN docs d ON f.corpus = d.corpus AND f.label = CAST(starts_with(d.doc_id, 'AU') AS INTEGER)
GROUP BY f.corpus, f.label"""

VOCABULARY_COVERAGE = f"""WITH {TRAIN_DICTIONARY}, {_parsed('test_lines', 'tparsed')},
{_tokens('tparsed', 'tpostings')},
known AS (SELECT tp.doc_id, count(v.word) AS kn, count(*) AS t FROM tpostings tp LEFT JOIN vocab v ON tp.word = v.word GROUP BY tp.doc_id),
docs AS (SELECT DISTINCT doc_id FROM tparsed)
SELECT CAST(coalesce(sum(k.t), 0) AS BIGINT) AS test_tokens, CAST(coalesce(sum(k.kn), 0) AS BIGINT) AS known_tokens,
       CASE WHEN sum(k.t) > 0 THEN sum(k.kn) / sum(k.t) END AS known_share,
       CAST(count(*) AS BIGINT) AS test_documents,
       CAST(count(*) FILTER (WHERE coalesce(k.kn, 0) = 0) AS BIGINT) AS dropped_documents
FROM docs d LEFT JOIN known k ON d.doc_id = k.doc_id"""

DROPPED_DOCUMENTS = f"""WITH {TRAIN_DICTIONARY}, {_parsed('test_lines', 'tparsed')},
{_tokens('tparsed', 'tpostings')},
known AS (SELECT DISTINCT 'train' AS corpus, p.doc_id FROM postings p JOIN vocab v ON p.word = v.word
          UNION SELECT DISTINCT 'test', p.doc_id FROM tpostings p JOIN vocab v ON p.word = v.word),
docs AS (SELECT DISTINCT 'train' AS corpus, doc_id FROM parsed UNION SELECT DISTINCT 'test', doc_id FROM tparsed)
SELECT d.corpus, d.doc_id, CAST(starts_with(d.doc_id, 'AU') AS INTEGER) AS label
FROM docs d ANTI JOIN known k ON d.corpus = k.corpus AND d.doc_id = k.doc_id"""

REPORT_WEIGHTS_WITH_WORDS = f"""WITH {TRAIN_DICTIONARY}, imported AS ({MODEL_IMPORT})
SELECT i.run, i.pos, i.weight, v.word FROM imported i LEFT JOIN vocab v ON i.pos = v.pos"""

REPORT_TOP_TERMS = f"""WITH {_REPORT_LINES},
t AS (SELECT run, line_no,
        regexp_extract(value, '^\\(u?''([^'']*)'',\\s*([-+0-9.eE]+),\\s*(-?[0-9]+)\\)\\s*$', ['w', 'x', 'p']) AS m
      FROM rl WHERE regexp_matches(value, '^\\(u?''([^'']*)'',\\s*([-+0-9.eE]+),\\s*(-?[0-9]+)\\)\\s*$'))
SELECT run, CAST(row_number() OVER (PARTITION BY run ORDER BY line_no) AS INTEGER) AS rank,
       m.w AS word, CAST(m.x AS DOUBLE) AS weight, CAST(m.p AS INTEGER) AS pos
FROM t"""

STREAM_DEDUP_FEED = f"WITH {_FEED_KEPT} SELECT msg_id, sent_at, received_at, value FROM kept"

STREAM_LATE_LINES = f"""WITH {_FEED_KEPT}
SELECT msg_id, sent_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM kept WHERE sent_at IS NOT NULL AND epoch_us(received_at) - epoch_us(sent_at) > 3600000000"""

_FEED_PARSED = f"""{_FEED_KEPT},
fparsed AS (
  SELECT msg_id, sent_at,
         substr(value, strpos(value, 'id="') + 4,
                greatest(strpos(value, '" url=') - (strpos(value, 'id="') + 4), 0)) AS doc_id,
         substr(value, strpos(value, '">') + 2,
                greatest(length(value) - (strpos(value, '">') + 2) + 1 - 6, 0)) AS text
  FROM kept
  WHERE contains(value, 'id') AND contains(value, 'url=')
    AND contains(value, 'id="') AND contains(value, '" url=') AND contains(value, '">')
)"""

STREAM_PARSE_FEED = f"WITH {_FEED_PARSED} SELECT msg_id, sent_at, doc_id, text FROM fparsed"

STREAM_WORD_COUNTS = f"""WITH {_FEED_PARSED},
{_tokens('fparsed', 'fpostings')}
SELECT word, count(*) AS n FROM fpostings GROUP BY word"""

STREAM_VOCABULARY = f"""WITH {_FEED_PARSED},
{_tokens('fparsed', 'postings')},
{_VOCAB}
SELECT word, pos, n FROM vocab"""

STREAM_HOURLY_COUNTS = f"""WITH {_FEED_PARSED}
SELECT time_bucket(INTERVAL 1 HOUR, sent_at::TIMESTAMP) AS window_start, count(*) AS messages,
       CAST(count(*) FILTER (WHERE starts_with(doc_id, 'AU')) AS BIGINT) AS court_cases
FROM fparsed WHERE sent_at IS NOT NULL GROUP BY 1"""

_FEED_SCORES = f"""{_FEED_PARSED},
fwords AS (SELECT DISTINCT msg_id, doc_id,
             unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), '[a-z]+')) AS word
           FROM fparsed),
m AS (SELECT DISTINCT pos, word, weight FROM model_weights WHERE model = 'm_presence_20k'),
s AS (SELECT f.msg_id, f.doc_id, sum(m.weight) AS margin FROM fwords f JOIN m ON f.word = m.word
      GROUP BY f.msg_id, f.doc_id),
fpreds AS (SELECT msg_id, doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label,
             1.0 / (1.0 + exp(-margin)) AS probability,
             CAST(1.0 / (1.0 + exp(-margin)) >= 0.3 AS INTEGER) AS prediction FROM s)"""

STREAM_SCORE_FEED = f"WITH {_FEED_SCORES} SELECT msg_id, doc_id, label, probability, prediction FROM fpreds"

STREAM_QUALITY_COUNTS = f"""WITH {_FEED_SCORES}
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
FROM fpreds"""

EVALUATE_REPORT_MODEL = f"""WITH {_parsed('train_lines')},
{_tokens('parsed', 'postings')},
counts AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
ranked AS (SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS pos FROM counts),
imported AS ({MODEL_IMPORT}),
rweights AS (SELECT i.run AS model, i.pos, r.word, i.weight FROM imported i JOIN ranked r ON i.pos = r.pos),
{_parsed('test_lines', 'tparsed')},
{_tokens('tparsed', 'tpostings')},
docwords AS (SELECT DISTINCT doc_id, word FROM tpostings),
scores AS (SELECT w.model, d.doc_id, sum(w.weight) AS margin
           FROM docwords d JOIN rweights w ON d.word = w.word GROUP BY w.model, d.doc_id),
preds AS (SELECT model, doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label,
                 CAST(1.0 / (1.0 + exp(-margin)) >= 0.3 AS INTEGER) AS prediction FROM scores),
conf AS (
  SELECT m.run AS model,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM (SELECT DISTINCT run FROM model_reports) m LEFT JOIN preds p ON m.run = p.model
  GROUP BY m.run
)
SELECT model AS run, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       round(CAST(CASE WHEN tp + fp > 0 THEN 200.0 * tp / (2 * tp + fp + fn) END AS DECIMAL(18, 6)), 2)::DOUBLE AS f1_percent
FROM conf"""

REFERENCE_SQL = {
    "corpus_scan": CORPUS_SCAN,
    "valid_lines": VALID_LINES,
    "parse_documents": PARSE_DOCUMENTS,
    "malformed_lines": MALFORMED_LINES,
    "tokenize": TOKENIZE,
    "token_postings": TOKEN_POSTINGS,
    "prefix_label": PREFIX_LABEL,
    "word_counts": WORD_COUNTS,
    "top_words": TOP_WORDS,
    "vocabulary": VOCABULARY,
    "vocab_filter": VOCAB_FILTER,
    "word_positions": WORD_POSITIONS,
    "report_export": WORD_POSITIONS,
    "word_rank_report": WORD_POSITIONS,
    "encode_tokens": ENCODE_TOKENS,
    "doc_positions": DOC_POSITIONS,
    "term_frequency": TERM_FREQUENCY,
    "binary_features": BINARY_FEATURES,
    "labeled_features": LABELED_FEATURES,
    "model_import": MODEL_IMPORT,
    "report_summary": REPORT_SUMMARY,
    "report_top_terms": REPORT_TOP_TERMS,
    "report_weights_with_words": REPORT_WEIGHTS_WITH_WORDS,
    "loss_curve": LOSS_CURVE,
    "history_export": HISTORY_EXPORT,
    "cost_run_summary": COST_RUN_SUMMARY,
    "score_documents": SCORE_DOCUMENTS,
    "classify": CLASSIFY,
    "confusion_matrix": CONFUSION_MATRIX,
    "precision_recall": PRECISION_RECALL,
    "f1_score": F1_SCORE,
    "evaluate_weight_table": EVALUATE_WEIGHT_TABLE,
    "evaluate_report_model": EVALUATE_REPORT_MODEL,
    "threshold_sweep": THRESHOLD_SWEEP,
    "misclassified_documents": MISCLASSIFIED_DOCUMENTS,
    "top_terms": TOP_TERMS,
    "bottom_terms": BOTTOM_TERMS,
    "log_loss": LOG_LOSS,
    "loss_gradient": LOSS_GRADIENT,
    "gradient_step": GRADIENT_STEP,
    "model_export": MODEL_EXPORT,
    "corpus_quality_report": CORPUS_QUALITY_REPORT,
    "duplicate_lines": DUPLICATE_LINES,
    "merged_documents": MERGED_DOCUMENTS,
    "document_lengths": DOCUMENT_LENGTHS,
    "label_balance": LABEL_BALANCE,
    "vocabulary_coverage": VOCABULARY_COVERAGE,
    "dropped_documents": DROPPED_DOCUMENTS,
    "stream_dedup_feed": STREAM_DEDUP_FEED,
    "stream_late_lines": STREAM_LATE_LINES,
    "stream_parse_feed": STREAM_PARSE_FEED,
    "stream_word_counts": STREAM_WORD_COUNTS,
    "stream_vocabulary": STREAM_VOCABULARY,
    "stream_hourly_counts": STREAM_HOURLY_COUNTS,
    "stream_score_feed": STREAM_SCORE_FEED,
    "stream_quality_counts": STREAM_QUALITY_COUNTS,
}
