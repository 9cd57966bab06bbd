"""Boosted-tree models: trained with Spark MLlib, stored as tables of trees and scored on executors."""
