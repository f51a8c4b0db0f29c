"""DataFrame transformations. They take DataFrames and dates as arguments and publish no tables."""
