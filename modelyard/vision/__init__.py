"""Computer vision: photo tables, annotations, detector evaluation, and the pet and digit classifiers."""
