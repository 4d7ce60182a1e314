"""Default dates for plans, fixed so that runs are reproducible."""

from datetime import date, datetime

# Default run timestamp for syncs.
RUN_AT = datetime(2025, 7, 1)

# As-of timestamp of the stored tables, and the start date of their history.
STORED_AS_OF = datetime(2025, 3, 1)
HISTORY_START = date(2024, 1, 1)

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
TRAIN_BEFORE = datetime(2024, 11, 1)
FORECAST_START = date(2025, 2, 1)
