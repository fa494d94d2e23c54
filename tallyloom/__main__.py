from tallyloom.plans.cli import main

main()
