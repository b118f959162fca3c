"""Transform raw events and item properties into train, validation and test splits."""
