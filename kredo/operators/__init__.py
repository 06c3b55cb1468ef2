"""DataFrame -> DataFrame jobs over shipments, ratings and the rating log."""
