"""Generic DataFrame operators. Every function takes DataFrames (and column names or
constants) and returns a DataFrame; none collects fact data to the driver."""
