"""DataFrame -> DataFrame operators over store snapshots and raw inputs."""
