"""fleetlake: Spark jobs for high-frequency positioning data of transit vehicles.

Works out which hourly dumps are available and not yet archived, parses dump
text with a fixed 44-column schema, filters, converts epoch milliseconds to
UTC timestamps and dates, writes grouped compressed extracts, and reports on
data quality and fleet operations. Everything is a DataFrame plan.
"""
