"""Default settings for the two text models and their neighbour lists."""

# The standard models truncate text to this many code points. Operators do not truncate by
# default, and every job that truncates accepts ``max_chars=None`` to use the full text.
MAX_CHARS = 2000

# Hashed TF-IDF model, used to precompute the neighbour lists.
NUM_HASH_FEATURES = 5000
MAX_DISTANCE = 1.1
SAMPLE_SIZE = 10000
LSH_TABLES = 3
LSH_BUCKET_LENGTH = 2.0

# Latent semantic analysis (LSA) model, the fallback for songs with no precomputed neighbours.
VOCABULARY_SIZE = 5000
DIMENSIONS = 100

# The fraction of true matches that approximate search is tuned to find.
TARGET_RECALL = 0.96

NUM_NEIGHBOURS = 10
SEED = 42
