"""seqframe: Spark jobs for installed-app sequence data.

The library turns uploaded JSON app lists into time-ordered token sequences,
builds a frequency vocabulary, encodes, frames and masks the sequences for
encoder models, prepares labelled train / out-of-time examples with sample
weights, and evaluates logged or freshly computed scores (AUC, KS, PSI and
friends). Every step is a DataFrame transformation, so it runs unchanged on a
laptop session or a large cluster.
"""

__version__ = "0.1.0"

# Raised by hand when a job's written tables or stream state change meaning:
# tables and checkpoints written under another number are left alone.
OUTPUT_FORMAT = 4
