"""Customer master data: SCD Type 2 history, current dimension, merges and masked views."""
