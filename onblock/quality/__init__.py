"""Raw data profiling and checks for constraints that file storage doesn't enforce."""
