"""Benchmark scoring queries in DuckDB SQL."""

from speechprep.queries.common_sql import edit_distance_sql, normalized, words

LATEST_PREDICTIONS = """latest AS (
    SELECT * FROM test_predictions
    QUALIFY row_number() OVER (PARTITION BY model, utterance_id ORDER BY prediction_id DESC) = 1)"""

PAIRS = f"""{LATEST_PREDICTIONS},
texts AS (
    SELECT model, utterance_id, lang, split, gender, raw_transcription, coalesce(hypothesis, '') AS answer,
           {words("raw_transcription")} AS said, {words("answer")} AS heard
    FROM latest JOIN eval_utterances USING (utterance_id) WHERE raw_transcription IS NOT NULL),
pairs AS (
    SELECT *, len(said) AS ref_words, len(heard) AS hyp_words, {edit_distance_sql("said", "heard")} AS edits FROM texts)"""

WER_PAIRS = f"""
WITH {PAIRS}
SELECT model, utterance_id, ref_words::INT AS ref_words, hyp_words::INT AS hyp_words, edits::INT AS edits,
       edits / nullif(ref_words, 0) AS wer
FROM pairs"""

WER_CORPUS = f"""
WITH {PAIRS},
rates AS (
    SELECT model, count(*) AS n_pairs, sum(edits)::BIGINT AS edits, sum(ref_words)::BIGINT AS ref_words,
           sum(edits) / nullif(sum(ref_words), 0) AS wer
    FROM pairs GROUP BY model)
SELECT *, CASE WHEN wer IS NOT NULL
               THEN 1 + (SELECT count(*) FROM rates other WHERE other.wer < rates.wer)::INT END AS place
FROM rates"""

WER_BY_SLICE = f"""
WITH {PAIRS},
sliced AS (
    SELECT model, edits, ref_words,
           unnest(['lang', 'split', 'gender']) AS dimension, unnest([lang, split, gender]) AS value
    FROM pairs),
rates AS (
    SELECT model, dimension, coalesce(value, 'unknown') AS slice_value, count(*) AS n_pairs,
           sum(edits)::BIGINT AS edits, sum(ref_words)::BIGINT AS ref_words,
           100 * sum(edits) / nullif(sum(ref_words), 0) AS wer_percent
    FROM sliced GROUP BY ALL)
SELECT rates.*, baseline.wer_percent - rates.wer_percent AS improvement
FROM rates LEFT JOIN (SELECT * FROM rates WHERE model = 'baseline') baseline USING (dimension, slice_value)"""

WER_ERROR_BREAKDOWN = f"""
WITH {PAIRS},
aligned AS (
    SELECT *, {edit_distance_sql("said", "heard", 1_000_000, 1_000_001)} % 1000000 AS swapped,
           (ref_words + hyp_words - edits - swapped) // 2 AS matched
    FROM pairs)
SELECT model, sum(matched)::BIGINT AS hits, sum(swapped)::BIGINT AS substitutions,
       sum(ref_words - matched - swapped)::BIGINT AS deletions,
       sum(hyp_words - matched - swapped)::BIGINT AS insertions,
       count(*) FILTER (edits = 0) AS n_perfect
FROM aligned GROUP BY model"""

WER_NORMALIZED = f"""
WITH {PAIRS},
cleaned AS (
    SELECT *, {words(normalized("raw_transcription"))} AS clean_said, {words(normalized("answer"))} AS clean_heard
    FROM pairs),
rescored AS (SELECT *, {edit_distance_sql("clean_said", "clean_heard")} AS clean_edits FROM cleaned)
SELECT model, sum(edits) / nullif(sum(ref_words), 0) AS raw_wer,
       sum(clean_edits) / nullif(sum(len(clean_said)), 0) AS normalized_wer,
       count(*) FILTER (clean_edits < edits) AS n_improved
FROM rescored GROUP BY model"""

MODEL_HEAD_TO_HEAD = f"""
WITH {PAIRS},
duels AS (
    SELECT own.model, utterance_id, own.ref_words, own.edits - baseline.edits AS extra
    FROM pairs own JOIN pairs baseline USING (utterance_id)
    WHERE own.model <> 'baseline' AND baseline.model = 'baseline')
SELECT model, count(*) FILTER (extra < 0) AS n_better, count(*) FILTER (extra = 0) AS n_same,
       count(*) FILTER (extra > 0) AS n_worse, -100 * sum(extra) / nullif(sum(ref_words), 0) AS improvement,
       first(utterance_id ORDER BY extra DESC, utterance_id) FILTER (extra > 0) AS worst_utterance_id,
       (max(extra) FILTER (extra > 0))::INT AS worst_extra_edits
FROM duels GROUP BY model"""

PREDICTION_COVERAGE = f"""
WITH {LATEST_PREDICTIONS},
deliveries AS (
    SELECT model, count(*) AS n_rows, count(*) - count(DISTINCT prediction_id) AS n_repeated,
           count(DISTINCT prediction_id) - count(DISTINCT utterance_id) AS n_retries
    FROM test_predictions GROUP BY model),
classes AS (
    SELECT model, count(*) FILTER (NOT known) AS n_unmatched,
           count(*) FILTER (known AND hypothesis IS NULL) AS n_failed, count(hypothesis) FILTER (known) AS n_answered,
           (SELECT count(*) FROM eval_utterances) - count(*) FILTER (known) AS n_missing
    FROM (SELECT *, utterance_id IN (SELECT utterance_id FROM eval_utterances) AS known FROM latest) GROUP BY model)
SELECT * FROM deliveries JOIN classes USING (model)"""


def _test_wer_sql(models: str) -> str:
    """Build CTEs that score each of `models` on every test utterance, treating missing predictions as empty."""
    return f"""{LATEST_PREDICTIONS},
test_texts AS (
    SELECT model, {words("raw_transcription")} AS said, {words("coalesce(hypothesis, '')")} AS heard
    FROM (SELECT utterance_id, raw_transcription, unnest({models}) AS model FROM eval_utterances
          WHERE lang = 'hi_in' AND split = 'test' AND raw_transcription IS NOT NULL)
    LEFT JOIN latest USING (model, utterance_id)),
test_rates AS (
    SELECT model, 100 * sum({edit_distance_sql("said", "heard")}) / nullif(sum(len(said)), 0) AS wer_percent
    FROM test_texts GROUP BY model),
compared AS (
    SELECT model, wer_percent,
           CASE WHEN model <> 'baseline'
                THEN (SELECT wer_percent FROM test_rates WHERE model = 'baseline') - wer_percent END AS improvement
    FROM (SELECT unnest({models}) AS model) LEFT JOIN test_rates USING (model))"""


ALL_MODELS = "(SELECT list(DISTINCT model) FROM test_predictions)"

RESCORE_MODELS = f"""
WITH {_test_wer_sql("['baseline', 'tuned']")}
SELECT CASE model WHEN 'baseline' THEN 'Baseline' ELSE 'Fine-tuned' END AS model, wer_percent AS wer, improvement
FROM compared"""

EVALUATION_REPORT = f"""
WITH {_test_wer_sql(ALL_MODELS)}
SELECT model, wer_percent,
       CASE model WHEN 'baseline' THEN 'Baseline' ELSE printf('Improvement: %.2f%%', improvement) END AS notes
FROM compared"""

WER_REPORT_TEXT = f"""
WITH {_test_wer_sql(ALL_MODELS)},
cells AS (
    SELECT 1 AS line_no, ['Model', 'WER (%)', 'Improvement'] AS texts
    UNION ALL
    SELECT 2 + (row_number() OVER (ORDER BY model <> 'baseline', model))::INT,
           [model] || [coalesce(printf('%.2f', number), chr(8212)) FOR number IN [wer_percent, improvement]]
    FROM compared)
SELECT line_no, array_to_string([text || repeat(' ', [30, 10, 15][i] - length(text)) FOR text, i IN texts], ' ') AS line
FROM cells
UNION ALL
SELECT 2, repeat('-', 60)"""
