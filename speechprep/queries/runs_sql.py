"""Training run queries in DuckDB SQL."""

from speechprep.queries.common_sql import edit_distance_sql, words
from speechprep.queries.tokens_sql import DECODED, id_of

WER_AGGREGATES = """sum(edits)::BIGINT AS edits, sum(ref_words)::BIGINT AS ref_words,
       sum(edits) / nullif(sum(ref_words), 0) AS wer"""

SCORED = f"""{DECODED},
scored AS (
    SELECT run_id, step, row_no, logged_at, len(said) AS ref_words, {edit_distance_sql("said", "heard")} AS edits
    FROM (SELECT *, {words("reference")} AS said, {words("coalesce(hypothesis, '')")} AS heard
          FROM decoded WHERE reference IS NOT NULL))"""

EVALUATIONS = f"""{SCORED},
evaluations AS (
    SELECT run_id, step, count(*) AS n_samples, {WER_AGGREGATES}, max(logged_at) AS last_logged_at
    FROM scored GROUP BY run_id, step)"""

LATEST_ENTRIES = """entries AS (
    SELECT *, step > 0 AND step % 200 = 0 AS saved FROM trainer_log
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY entry_id DESC) = 1)"""

VALIDATION_WER_CURVE = f"""
WITH {EVALUATIONS}
SELECT * EXCLUDE (last_logged_at), min(wer) OVER (PARTITION BY run_id ORDER BY step) AS best_so_far FROM evaluations"""

SELECT_CHECKPOINTS = f"""
WITH {EVALUATIONS}
SELECT run_id, first(step ORDER BY wer, step) AS best_step, min(wer) AS best_wer, max(step) AS last_step,
       arg_max(wer, step) AS last_wer, count(*) AS n_candidates
FROM evaluations WHERE ref_words > 0 AND step > 0 AND step % 200 = 0 GROUP BY run_id"""

BEST_CHECKPOINT = f"""
WITH {LATEST_ENTRIES}
SELECT run_id, first(step ORDER BY wer, step) FILTER (saved) AS best_step, min(wer) FILTER (saved) AS best_wer,
       count(*) AS n_evaluations, coalesce(min(wer) FILTER (NOT saved) < best_wer, false) AS unsaved_better
FROM entries WHERE isfinite(wer) GROUP BY run_id HAVING bool_or(saved)"""

WER_BY_SPEAKER = f"""
WITH {SCORED}
SELECT speaker_id, count(DISTINCT run_id) AS n_runs, count(*) AS n_samples, {WER_AGGREGATES}
FROM (SELECT * FROM scored QUALIFY step = max(step) OVER (PARTITION BY run_id)) LEFT JOIN manifest USING (row_no)
GROUP BY speaker_id"""

HARDEST_SAMPLES = f"""
WITH {SCORED},
rates AS (SELECT row_no, count(*) AS n_scored, {WER_AGGREGATES}, min(edits)::INT AS min_edits FROM scored GROUP BY row_no)
SELECT (row_number() OVER (ORDER BY wer DESC, row_no))::INT AS place, row_no, recording_id, n_scored, wer, min_edits
FROM rates LEFT JOIN manifest USING (row_no) WHERE wer IS NOT NULL QUALIFY place <= 100"""

GENERATION_LIMIT_HITS = f"""
WITH {DECODED},
measured AS (
    SELECT *, len([id FOR id IN pred_ids IF id NOT IN (-100, pad)]) AS length
    FROM (SELECT *, {id_of("<pad>")} AS pad, {id_of("<eos>")} AS eos FROM decoded))
SELECT step, count(*) AS n_rows, count(*) FILTER (pred_ids IS NULL) AS n_failed,
       count(*) FILTER (length >= 225 AND NOT list_contains(pred_ids, eos)) AS n_cut,
       count(*) FILTER (hypothesis = '') AS n_empty, avg(length) AS mean_length
FROM measured GROUP BY step"""

TRAINING_RUN_SUMMARY = f"""
WITH {LATEST_ENTRIES},
moves AS (
    SELECT *, step - lag(step) OVER run AS n_steps, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER run AS n_micros
    FROM (SELECT DISTINCT * FROM trainer_log) WINDOW run AS (PARTITION BY run_id ORDER BY entry_id)),
pace AS (
    SELECT run_id, last(step ORDER BY entry_id) AS last_step, count(*) FILTER (n_steps <= 0) AS n_resumes,
           sum(n_micros) FILTER (n_steps > 0) / 1e6 / sum(n_steps) FILTER (n_steps > 0) AS seconds_per_step
    FROM moves GROUP BY run_id),
losses AS (
    SELECT run_id, first(loss ORDER BY step) FILTER (isfinite(loss)) AS first_loss,
           last(loss ORDER BY step) FILTER (isfinite(loss)) AS last_loss,
           min(step) FILTER (NOT isfinite(loss)) AS diverged_at
    FROM entries GROUP BY run_id)
SELECT run_id,
       CASE WHEN diverged_at IS NOT NULL THEN 'diverged' WHEN last_step >= 2000 THEN 'finished' ELSE 'unfinished' END
           AS status,
       last_step, n_resumes, first_loss, last_loss, diverged_at, seconds_per_step,
       CASE WHEN status = 'unfinished' THEN (2000 - last_step) * seconds_per_step / 3600 END AS hours_left
FROM pace JOIN losses USING (run_id)"""
