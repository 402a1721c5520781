"""End-to-end jobs. Each public function takes a SparkSession and the folder of landed tables."""
