"""chargegrid: Spark jobs for planning an electric-vehicle charging network.

The library cleans and merges charge-point feeds, keeps each point's newest
status (in batch or as a stream), measures demand, availability and energy
use by district, projects charger shortfalls under growth scenarios and ranks
candidate sites for new chargers with distributed spatial joins and density
clustering. Every operator is a function from DataFrames to a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
