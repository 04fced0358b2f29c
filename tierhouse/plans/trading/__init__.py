"""Trading pipeline: time zone normalization across desks, and daily volume and portfolio values in exact decimals."""
