"""Jobs composed from the operators: music and arrivals star schemas, history and reports."""
