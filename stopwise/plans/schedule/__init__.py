"""Schedule building blocks (calls, hops, runs, service days) and the timetables derived from them."""
