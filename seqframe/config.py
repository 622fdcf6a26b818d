"""Shared constants and defaults of the sequence pipeline."""

from __future__ import annotations

# Reserved vocabulary entries, in id order: padding, unknown app, sequence
# start, sequence end and the masked-token marker.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
PAD_ID, UNK_ID, CLS_ID, SEP_ID, MASK_ID = 0, 1, 2, 3, 4
FIRST_APP_ID = len(SPECIAL_TOKENS)

# Label value for positions that carry no masked-token target.
IGNORE_LABEL = -100

# Preprocessing defaults.
INPUT_COL = "app_name"
OUTPUT_COL = "app_name_encoded"
SORT_KEY = "lastUpdateTime"
EXTRACT_KEY = "appName"
MIN_APP_COUNT = 200
MAX_VOCAB_SIZE = 10000

# Example building defaults.
MAX_LEN = 200
MLM_PROB = 0.15
MASK_SHARE = 0.8
RANDOM_SHARE = 0.1
SEED = 42
TRAIN_RATIO = 0.7
MLM_EPOCHS = 10

# Labelled data defaults.
LABEL_COL = "dpd5_ever"
OOT_CUTOFF = "2026-03-01 00:00:00"

# Evaluation defaults.
DECISION_THRESHOLD = 0.5
PSI_BINS = 10
PSI_FLOOR = 1e-6
KS_EPS = 1e-8

# Largest vocabulary that fits into every task as an in-memory lookup table.
MAX_LOOKUP_ENTRIES = 2_000_000
