"""Default thresholds and sizes shared across jobs."""

MIN_TRAINING_ROWS = 30
MIN_NEW_ROWS = 5
SEQUENCE_LENGTH = 5
EPOCHS = 100
BATCH_SIZE = 16
EARLY_STOPPING_PATIENCE = 15
SEED = 42

MOVE_LIMIT_PCT = 5.0
MOVE_THRESHOLD_PCT = 0.5
SIGNAL_THRESHOLD_PCT = 0.5

POLL_SECONDS = 60
WINDOW_MINUTES = 5
LATENESS_MINUTES = 60
INACTIVITY_MINUTES = 10
RETENTION_HOURS = 7 * 24
