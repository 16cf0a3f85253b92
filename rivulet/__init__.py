"""rivulet: DataFrame operators for click streams, message logs and text lines.

Every operator takes and returns a Spark DataFrame.  Keys, times and gaps are
columns; windows, joins and rolling aggregates are declared with the DataFrame
API so that Catalyst plans them and the same code runs on bounded tables and,
where Spark allows it, on Structured Streaming inputs.
"""

__version__ = "0.1.0"
