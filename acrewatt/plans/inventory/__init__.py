"""Clean, validate, profile and publish the manually maintained facility inventory."""
