"""DuckDB SQL equivalents of the exact queries in `dipsift.queries.scoring`."""

from dipsift.queries.inputs_sql import (
    CONFUSION_COUNTS,
    DECIDED_ROWS,
    ALL_MODELS,
    SCALED_TERM,
    decided_rows_sql,
    hash_fraction_sql,
    roc_auc_sql,
    scored_rows_sql,
)

SCORE_CATALOG = f"""
    SELECT rowid, model_id, margin, probability, prediction FROM {scored_rows_sql("koi_catalog")}"""

TOP_CANDIDATES = f"""
    SELECT row_number() OVER (ORDER BY min(margin), rowid)::INTEGER AS place, rowid,
           min(margin) AS margin, 1 / (1 + exp(least(min(margin), 709))) AS planet_probability
    FROM {scored_rows_sql("koi_catalog")}
    WHERE koi_disposition = 'CANDIDATE'
    GROUP BY rowid
    QUALIFY place <= 100"""

CONFUSION_MATRIX = f"""
    SELECT model_id, label, prediction, count(*) AS n_rows, accuracy
    FROM (
        SELECT *, avg((label = prediction)::INTEGER) OVER (PARTITION BY model_id) AS accuracy
        FROM {scored_rows_sql(DECIDED_ROWS, ALL_MODELS)})
    GROUP BY ALL"""

ACCURACY_BY_RELEASE = f"""
    SELECT koi_tce_delivname, count(*) AS n_rows,
           count(*) FILTER (label = prediction) AS n_correct, n_correct / n_rows AS accuracy
    FROM {scored_rows_sql(decided_rows_sql("(FROM koi_catalog UNION ALL BY NAME FROM koi_deliveries)"))}
    GROUP BY koi_tce_delivname"""

MODEL_AUC = f"FROM {roc_auc_sql(scored_rows_sql(DECIDED_ROWS), 'model_id', 'margin')}"

_VALIDATION_ROWS = f"(FROM {DECIDED_ROWS} WHERE {hash_fraction_sql(12345)} < 0.9 AND {hash_fraction_sql(123456)} >= 0.7)"

BEST_MODEL = f"""
    SELECT model_id, round(log10(nullif(reg_param, 0)), 1) AS penalty_exponent, auc,
           row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id) = 1 AS chosen
    FROM saved_models
    LEFT JOIN {roc_auc_sql(scored_rows_sql(_VALIDATION_ROWS, ALL_MODELS), "model_id", "margin")}
    USING (model_id)"""

MODEL_REPORT = f"""
    SELECT *, row_number() OVER (ORDER BY mean_abs_effect DESC, feature)::INTEGER AS place
    FROM (
        SELECT term.feature, model_id, model.intercept, model.reg_param, term.weight,
               avg(abs(term.weight * {SCALED_TERM})) AS mean_abs_effect
        FROM (SELECT *, unnest(model.terms) AS term FROM {scored_rows_sql("koi_catalog")})
        GROUP BY ALL)"""

THRESHOLD_SWEEP = f"""
    SELECT threshold_pct, {CONFUSION_COUNTS}, tp / nullif(tp + fn, 0) AS tpr,
           fp / nullif(fp + tn, 0) AS fpr, (tn + tp) / count(*) AS accuracy
    FROM (
        SELECT *, probability > threshold_pct / 100 AS predicted
        FROM (
            SELECT label, probability, unnest(range(1, 100))::INTEGER AS threshold_pct
            FROM {scored_rows_sql(DECIDED_ROWS)}))
    GROUP BY threshold_pct"""

MODEL_CALIBRATION = f"""
    SELECT least(floor(probability * 10), 9)::INTEGER AS band_no, count(*) AS n_rows,
           avg(probability) AS mean_probability, avg(label) AS positive_share
    FROM {scored_rows_sql(DECIDED_ROWS)}
    GROUP BY band_no"""

MODEL_OPTIMALITY = f"""
    WITH scores AS {scored_rows_sql(DECIDED_ROWS)}
    SELECT feature, gradient,
           CASE WHEN weight = 0 THEN greatest(abs(gradient) - reg_param, 0)
                ELSE abs(gradient + reg_param * sign(weight)) END AS violation
    FROM (
        SELECT term.feature, term.weight, model.reg_param,
               avg((probability - label) * {SCALED_TERM}) AS gradient
        FROM (SELECT *, unnest(model.terms) AS term FROM scores)
        GROUP BY ALL)
    UNION ALL
    SELECT '(intercept)', avg(probability - label), abs(avg(probability - label)) FROM scores"""

EXPLAIN_SCORES = f"""
    SELECT rowid, margin, [part.feature FOR part IN top] AS top_features,
           [part.effect FOR part IN top] AS top_effects
    FROM (
        SELECT rowid, margin, list_sort([
            struct_pack(rank := -abs(part.effect), feature := part.feature, effect := part.effect)
            FOR part IN list_transform(model.terms, lambda term: struct_pack(
                feature := term.feature, effect := term.weight * {SCALED_TERM}))
            IF part.effect <> 0])[:3] AS top
        FROM {scored_rows_sql("koi_catalog")})"""

EXCHANGE_MODELS = f"""
    SELECT model_id, reg_param, intercept, [term.feature FOR term IN terms] AS feature_names,
           [term.centre FOR term IN terms] AS centres, [term.spread FOR term IN terms] AS spreads,
           [term.weight FOR term IN terms] AS coefficients,
           n_rows, n_predicted_positive, mean_probability
    FROM saved_models
    JOIN (
        SELECT model_id, count(*) AS n_rows, count(*) FILTER (margin > 0) AS n_predicted_positive,
               avg(probability) AS mean_probability
        FROM {scored_rows_sql("koi_catalog", ALL_MODELS)}
        GROUP BY model_id)
    USING (model_id)"""
