"""The batching and benchmark queries in DuckDB SQL."""

from speechprep.queries.tokens_sql import DISTINCT_PREDICTIONS, id_of

BATCHED = f"""{DISTINCT_PREDICTIONS},
batched AS (
    SELECT run_id, step, row_no, [id FOR id IN label_ids IF id <> -100] AS ids,
           (row_number() OVER (PARTITION BY run_id, step ORDER BY row_no) - 1) // 4 AS batch_no
    FROM outputs WHERE label_ids IS NOT NULL)"""

COLLATE_BATCHES = f"""
WITH {BATCHED},
padded AS (
    SELECT *, list_resize(ids, max(len(ids)) OVER batch, -100) AS filled,
           bool_and(ids[1] IS NOT DISTINCT FROM {id_of("<bos>")}) OVER batch AS bos_stripped
    FROM batched WINDOW batch AS (PARTITION BY run_id, step, batch_no))
SELECT run_id, step, row_no, batch_no, CASE WHEN bos_stripped THEN filled[2:] ELSE filled END AS labels, bos_stripped
FROM padded"""

PADDING_OVERHEAD = f"""
WITH {BATCHED},
gaps AS (
    SELECT *, max(len(ids)) OVER (PARTITION BY run_id, step, batch_no) - len(ids) AS to_batch,
           max(len(ids)) OVER (PARTITION BY run_id, step) - len(ids) AS to_evaluation
    FROM batched)
SELECT run_id, count(DISTINCT (step, batch_no)) AS n_batches, sum(len(ids))::BIGINT AS n_tokens,
       sum(to_batch)::BIGINT AS batch_padding, sum(to_evaluation)::BIGINT AS fixed_padding,
       batch_padding / nullif(batch_padding + n_tokens, 0) AS padding_share
FROM gaps GROUP BY run_id"""

BENCHMARK_SLICE = """
SELECT utterance_id, gender, raw_transcription, audio.sampling_rate AS sampling_rate, len(audio.samples) AS n_samples,
       CASE WHEN audio.sampling_rate > 0 THEN n_samples / audio.sampling_rate END AS seconds
FROM eval_utterances WHERE lang = 'hi_in' AND split = 'test'"""
