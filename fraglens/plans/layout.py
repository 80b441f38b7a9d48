"""Job output paths, relative to the output folder. Each path is a folder of part files."""

ALIGNMENTS = "alignments"
DOWNSAMPLED_ALIGNMENTS = "downsampled_alignments"
QUARANTINE = "quarantine"
DAMAGED_FILES = "damaged_files"
LABELS = "labels"

SAMPLE_RECORDS = "sample_records"
SAMPLE_RESULTS = "sample_results"

INSERT_SIZE_SUMMARY = "insert_size_summary.txt"
METHYLATION_SUMMARY = "methylation_summary.txt"
POSITION_SUMMARY = "position_summary.txt"
COHORT_SUMMARIES = {
    "insert_size": INSERT_SIZE_SUMMARY,
    "methylation": METHYLATION_SUMMARY,
    "positions": POSITION_SUMMARY,
}
INVALID_STAGE_FILES = "invalid_stage_files"
SAMPLE_AUDIT = "sample_audit"
COVERAGE_QUALITY = "coverage_quality"
CONTIGS = "contigs"

MOTIF_FEATURES = "motif_features.csv"
FEATURE_MATRIX = "all_features_combined.csv"

FOLDS = "folds"
LEADERBOARD = "feature_selection_results.csv"
BEST_FEATURES = "best_features.json"
CLASSIFICATION = "classification_results.csv"
CLASSIFICATION_REPORT = "classification_output.txt"
PREDICTIONS = "out_of_fold_predictions"
LOGISTIC_MODEL = "logistic_model"
MODEL_SETTINGS = "model_settings"
TRAINING_SAMPLES = "training_samples"
SCORES = "scores"

CHART_PREFIX = "charts/"
COVERAGE_TRACK = f"{CHART_PREFIX}class_coverage_track.csv"
REGION_COMPARISON = f"{CHART_PREFIX}region_proportion_comparison.csv"
RUN_SUMMARY = f"{CHART_PREFIX}run_summary.csv"
