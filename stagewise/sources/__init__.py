"""Message sources: topic layouts, readers, decoding, landing and publishing."""
